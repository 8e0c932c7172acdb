"""Pure-Python reference codec for the Protobuf wire format, used to independently verify the library's encoding."""

from __future__ import annotations

from rowtide.plans.common_sql import IMAGE_FIELDS, INTEGER_TYPES

MEMBER_NUMBERS = {
    table: field_number for field_number, table in enumerate(IMAGE_FIELDS, start=1)
}


def encode_varint(value: int) -> bytes:
    value &= 2**64 - 1
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | str | bytes | None) -> bytes:
    """Encode one field. Nulls and default scalar values are omitted, but an empty nested message is written."""
    if value in (None, 0, ""):
        return b""
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def encode_message(values) -> bytes:
    return b"".join(
        field(field_number, value) for field_number, value in enumerate(values, start=1)
    )


def encode(
    table: str, operation: str, event_ms: int, before: list | None, after: list | None
) -> bytes:
    images = [
        None if row is None else field(MEMBER_NUMBERS[table], encode_message(row))
        for row in (before, after)
    ]
    return encode_message([table, operation, event_ms, *images])


def _parse_fields(data: bytes) -> dict[tuple[int, int], int | bytes]:
    """Return values keyed by (field number, wire type). Raise ValueError or IndexError on malformed input."""
    offset, fields = 0, {}

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for shift in range(0, 70, 7):
            value |= (data[offset] & 127) << shift
            offset += 1
            if data[offset - 1] < 128:
                return value
        raise ValueError("overlong varint")

    while offset < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if not 0 < field_number < 2**29 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        if wire_type == 0:
            fields[field_number, wire_type] = (read_varint() + 2**63) % 2**64 - 2**63
            continue
        length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
        if offset + length > len(data):
            raise ValueError("cut short")
        fields[field_number, wire_type], offset = (
            data[offset : offset + length],
            offset + length,
        )
    return fields


def _rows(image: bytes) -> dict[str, list]:
    members, rows = _parse_fields(image), {}
    for table, field_number in MEMBER_NUMBERS.items():
        if (field_number, 2) in members:
            values = _parse_fields(members[field_number, 2])
            numbered_columns = enumerate(IMAGE_FIELDS[table][1], start=1)
            rows[table] = [
                (
                    values.get((n, 0), 0)
                    if name in INTEGER_TYPES
                    else values.get((n, 2), b"").decode()
                )
                for n, name in numbered_columns
            ]
    return rows


def decode(data: bytes | None) -> tuple | None:
    """Return (table, operation, event_ms, before, after), or None if the input is null or malformed."""
    if data is None:
        return None
    try:
        event = _parse_fields(data)
        table, operation = (
            event.get((field_number, 2), b"").decode() for field_number in (1, 2)
        )
        before, after = (
            _rows(event.get((field_number, 2), b"")).get(table)
            for field_number in (4, 5)
        )
    except (ValueError, IndexError):
        return None
    return table, operation, event.get((3, 0), 0), before, after
