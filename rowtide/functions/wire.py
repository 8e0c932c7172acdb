"""Column functions that serialize and deserialize the topic's Protocol Buffers messages.

Spark's built-in ``to_protobuf`` and ``from_protobuf`` need an extra JAR, so these use Arrow UDFs
instead. Executor code is written as closures over plain values, which are pickled by value:
workers need ``pyarrow`` and, to parse untrusted bytes, ``protobuf``, but not this library.
"""

from collections.abc import Iterable, Iterator, Sequence
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.images import AFTER, BEFORE, image_type, image_values
from rowtide.shop import DELETE, TABLES, Table

try:
    from google.protobuf import descriptor_pb2
except ImportError:
    descriptor_pb2 = None

# The event message's fields, numbered from 1. An image holds one row of one of the tables.
EVENT_FIELDS = (
    ("table_name", "string"),
    ("operation", "string"),
    ("event_ms", "bigint"),
    (BEFORE, "Image"),
    (AFTER, "Image"),
)
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def event_type(tables: Sequence[Table] = TABLES) -> str:
    """Return the Spark DDL type of an event message."""
    fields = ", ".join(
        f"{name}: {image_type(tables) if dtype == 'Image' else dtype}"
        for name, dtype in EVENT_FIELDS
    )
    return f"struct<{fields}>"


def build_descriptor() -> bytes:
    """Build the serialized proto3 file descriptor from the table definitions."""
    if descriptor_pb2 is None:
        raise ImportError("the Protocol Buffers format needs the 'protobuf' package")
    proto = descriptor_pb2.FieldDescriptorProto
    scalar_types = {
        "bigint": proto.TYPE_INT64,
        "int": proto.TYPE_INT32,
        "string": proto.TYPE_STRING,
    }
    schema = descriptor_pb2.FileDescriptorProto(name="rowtide.proto", syntax="proto3")

    def add_message(name: str, fields: Iterable[tuple[str, str]], **options: int):
        message = schema.message_type.add(name=name)
        for number, (field_name, dtype) in enumerate(fields, start=1):
            type_kwargs = (
                {"type": scalar_types[dtype]}
                if dtype in scalar_types
                else {"type": proto.TYPE_MESSAGE, "type_name": dtype}
            )
            message.field.add(
                name=field_name,
                number=number,
                label=proto.LABEL_OPTIONAL,
                **type_kwargs,
                **options,
            )
        return message

    for table in TABLES:
        add_message(
            table.name, [(field.name, field.image_type) for field in table.fields]
        )
    add_message(
        "Image", [(table.member, table.name) for table in TABLES], oneof_index=0
    ).oneof_decl.add(name="row")
    add_message("Event", EVENT_FIELDS)
    return schema.SerializeToString()


def to_wire() -> Column:
    """Serialize each event in field number order, omitting null, zero and empty scalars.

    Encoding is vectorized over Arrow columns, which is many times faster than building a message per row.
    """
    layouts = [
        (table.name, [ARROW_TYPES[field.image_type] for field in table.fields])
        for table in TABLES
    ]

    def encode_varints(numbers: np.ndarray) -> pa.Array:
        """Encode 7 bits per byte, least significant first, with the continuation bit set on all but the last byte."""
        unsigned = numbers.astype(np.int64).view(np.uint64)
        max_bits = max(int(unsigned.max(initial=0)).bit_length(), 1)
        shifted = unsigned[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
        varint_bytes = np.minimum(shifted, shifted & 127 | 128).astype(np.uint8)
        byte_mask = shifted > 0
        byte_mask[:, 0] = True
        offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(varint_bytes[byte_mask])]
        return pa.Array.from_buffers(pa.binary(), len(unsigned), buffers)

    def encode_field(field_number: int, column: pa.Array) -> pa.Array:
        """Encode an integer, string or nested message (binary) field. Nested messages are written even if empty."""
        if pa.types.is_integer(column.type):
            values = column.fill_null(0).to_numpy()
            is_present = values != 0
            wire_type = 0
            parts = [encode_varints(values)]
        else:
            lengths = pc.binary_length(column).fill_null(0).to_numpy()
            is_present = (
                column.is_valid() if column.type == pa.binary() else lengths > 0
            )
            wire_type = 2
            parts = [encode_varints(lengths), column.cast(pa.binary())]
        tag = encode_varints(np.array([field_number << 3 | wire_type]))[0]
        return pc.if_else(
            is_present, pc.binary_join_element_wise(tag, *parts, b""), b""
        )

    def encode_message(columns: Iterable[pa.Array]) -> pa.Array:
        return pc.binary_join_element_wise(
            *[encode_field(*field) for field in enumerate(columns, start=1)], b""
        )

    def encode_images(table_names: pa.Array, values: pa.Array) -> pa.Array:
        encoded = pa.nulls(len(values), pa.binary())
        for field_number, (name, types) in enumerate(layouts, start=1):
            table_mask = pc.and_(pc.equal(table_names, name), values.is_valid())
            rows = values.filter(table_mask)
            columns = (
                pc.list_element(rows, index).cast(dtype)
                for index, dtype in enumerate(types)
            )
            encoded = pc.replace_with_mask(
                encoded, table_mask, encode_field(field_number, encode_message(columns))
            )
        return encoded

    @F.arrow_udf("binary")
    def encode_event(
        table: pa.Array,
        operation: pa.Array,
        event_ms: pa.Array,
        before: pa.Array,
        after: pa.Array,
    ) -> pa.Array:
        return encode_message(
            [
                table,
                operation,
                event_ms,
                encode_images(table, before),
                encode_images(table, after),
            ]
        )

    # Passing rows to Python has a per-column overhead, even for nulls, so each image is passed as a single array.
    return encode_event(
        "table_name", "operation", "event_ms", image_values(BEFORE), image_values(AFTER)
    )


def from_wire(
    value: Column, tables: Sequence[Table] = TABLES, both_images: bool = True
) -> Column:
    """Deserialize bytes into an event struct, returning null for null or malformed input.

    Unknown fields are skipped and missing scalars default to 0 or ''. Spark cannot prune columns inside
    a Python UDF, so callers should pass ``tables`` with only the fields they need; the whole message
    is validated either way. If ``both_images`` is false, the before image is populated only for a DELETE.
    """
    schema = build_descriptor()
    image_fields = [
        (
            t.member,
            pa.struct(
                [(field.name, ARROW_TYPES[field.image_type]) for field in t.fields]
            ),
        )
        for t in tables
    ]
    result_type = pa.struct(
        [
            (name, ARROW_TYPES.get(dtype, pa.struct(image_fields)))
            for name, dtype in EVENT_FIELDS
        ]
    )
    layouts = {
        table.name: (index, table.member, table.names)
        for index, table in enumerate(tables)
    }

    @F.arrow_udf(event_type(tables))
    def decode_event(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from google.protobuf import descriptor_pool, message_factory
        from google.protobuf.message import DecodeError

        def build_image_reader(index: int, member: str, field_names: list[str]):
            get_fields = (
                attrgetter(*field_names)
                if len(field_names) > 1
                else lambda row: (getattr(row, field_names[0]),)
            )
            left_pad = (None,) * index
            right_pad = (None,) * (len(layouts) - index - 1)
            return lambda image: (
                (*left_pad, get_fields(getattr(image, member)), *right_pad)
                if image.HasField(member)
                else None
            )

        # Message classes cannot be pickled, so each task builds its own from the schema.
        descriptors = (
            descriptor_pool.DescriptorPool()
            .AddSerializedFile(schema)
            .message_types_by_name
        )
        parse = message_factory.GetMessageClass(descriptors["Event"]).FromString
        readers = {
            name: build_image_reader(*layout) for name, layout in layouts.items()
        }

        def decode(payload: bytes) -> tuple | None:
            try:
                event = parse(payload)
            except (DecodeError, UnicodeDecodeError):
                return None
            table = event.table_name
            operation = event.operation
            reader = readers.get(table)
            before = (
                reader(event.before_image)
                if reader and (both_images or operation == DELETE)
                else None
            )
            return (
                table,
                operation,
                event.event_ms,
                before,
                reader(event.after_image) if reader else None,
            )

        for batch in batches:
            payloads = batch.to_numpy(zero_copy_only=False)
            yield pa.array(
                [None if payload is None else decode(payload) for payload in payloads],
                result_type,
            )

    # Mark as nondeterministic to prevent filter pushdown through the UDF, which would parse every message twice.
    return decode_event.asNondeterministic()(value)
