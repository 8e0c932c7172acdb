"""Tests for line deduplication against a brute-force reference, and for the line index lifecycle."""

import random
import re
from collections import defaultdict

import pytest

from rowtide.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.texts import make_documents_df, make_edge_case_rows, make_text


def brute_force(rows):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(3)
    banner = "Subscribe To Our Newsletter"
    line_pool = [make_text(seed, 6) for seed in range(70)]
    line_pool += ["", "é" * 19, "é" * 20, "É" * 20, banner, f" {banner.upper()}\r"] * 2
    rows = [(100 + i, "\n".join(rng.choices(line_pool, k=5))) for i in range(40)]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (-(2**63), banner),
        (None, banner),
        (60, f"{banner}\nshort\n" * 20_000),
    ]
    deduped_df = dedup_lines(make_documents_df(spark, rows), batches=batches)
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "finding"),
        brute_force(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0


def test_runs_are_compacted_by_level_and_never_shuffled(spark, folder):
    def make_batch(batch_id):
        return hash_lines(
            make_documents_df(
                spark,
                [(batch_id, f"a line that every batch has\n{make_text(batch_id, 8)}")],
            )
        )

    for batch_id in range(3):
        LineIndex(folder, fan_in=2).add(make_batch(batch_id), batch_id)
    index = LineIndex(folder, fan_in=2)
    index.add(make_batch(1), 1)
    assert [(run.first, run.last, run.level) for run in index.runs()] == [
        (0, 1, 1),
        (2, 2, 0),
    ]
    assert_rows(index.surplus().select("doc_id", "line_no"), [(1, 0), (2, 0)])
    plan = get_executed_plan(index.unseen(make_batch(3)))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    with pytest.raises(ValueError, match="batch 3 must be added before"):
        index.add(make_batch(4), 4)
