"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

from farelens.llm import queries
from farelens.llm.line_dedup import drop_shared_lines, compute_keep_bitmaps
from farelens.llm.queries_sql import SHARED_LINE_REPORT
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

FOOTER = "All rights reserved by nobody"


def reference_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]


def test_report_matches_reference_sql(spark, data_dir):
    report_df = queries.shared_line_report(spark, data_dir)
    assert_matches_sql(report_df, SHARED_LINE_REPORT, data_dir)


def test_bitmaps_run_length_encode_kept_lines(spark):
    rows = [
        (1, f"a\nb\n{FOOTER}\n {FOOTER.upper()}\r\nc\n"),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
        (4, None),
    ]
    bitmaps_df = compute_keep_bitmaps(documents(spark, rows))
    run_columns = "keep_runs.start", "keep_runs.length"
    assert_rows(
        bitmaps_df.select("row_key.doc_id", "n_lines", "n_dropped", *run_columns),
        [
            (1, 6, 2, [0, 4], [2, 2]),
            (2, 1, 1, [], []),
            (3, 2, 0, [0], [2]),
            (4, 1, 0, [0], [1]),
        ],
    )


def test_hashes_are_range_partitioned_without_hash_repartitioning(spark):
    plan = get_physical_plan(compute_keep_bitmaps(documents(spark, [(1, FOOTER)])))
    assert (
        plan.count("rangepartitioning(hash") == 2
        and "hashpartitioning(hash" not in plan
    )


def test_frequent_rare_and_edge_case_lines_match_reference(spark, as_if_large):
    rng = random.Random(1)
    pool = [f"a line that is rarely shared {n}" for n in range(300)]
    pool += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "\u00a0" + "é" * 20,
        "\x0b" + "é" * 20,
        "",
    ] * 2
    rows = [(n, "\n".join([*rng.choices(pool, k=3), FOOTER])) for n in range(10, 310)]
    rows += [
        *make_edge_case_rows(),
        (None, FOOTER),
        (309, FOOTER),
        (5, f"x\n{FOOTER}\n" * 30_000),
    ]
    rows += [(8, "only in repeats of one document")] * 3
    deduplicated_df = drop_shared_lines(add_colliding_columns(documents(spark, rows)))
    assert_rows(
        check_and_drop_colliding_columns(deduplicated_df), reference_dedup(rows)
    )
