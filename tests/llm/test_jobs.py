"""End-to-end tests that run the corpus jobs and pipeline on complete data directories."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from parceltide import cli
from parceltide.llm import queries, queries_sql
from parceltide.llm.__main__ import JOBS
from parceltide.sources.datasets import read_table
from tests.comparison import assert_same_rows, query
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    records,
    table,
    words,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table_name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table_name}.parquet")[:0],
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.jaccard_join, queries_sql.JACCARD_GROUPS_SQL),
        (queries.url_filter, queries_sql.URL_VERDICTS_SQL),
        (queries.license_scan, queries_sql.BASE_PHRASE_POSITIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    expected = query(sample_dir, sql)
    assert_same_rows(job(spark, sample_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, job):
    assert records(job(spark, no_rows_dir)) == []


def test_cli_saves_sequences_with_minimal_padding(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            ["training_sequences", sample_dir, "--save", f"{tmp_path}/out"], spark, JOBS
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").selectExpr("avg(n_tokens)").first()[0]
        > 0.99 * 2048
    )
    assert all(job_name in cli.build_parser(JOBS).format_help() for job_name in JOBS)


def test_quality_classifier_has_high_recall_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.quality_classifier(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    hits_df = predictions_df.filter("held_out").selectExpr(
        "quality", "int(predicted = quality) AS hit"
    )
    recall_df = hits_df.groupBy("quality").avg("hit")
    assert min(collect_by_id(recall_df, "avg(hit)").values()) >= 0.9


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, rng.randint(12, 30)) for _ in range(160)]
    benchmark_item = generate_text(rng, 4)
    # Synthetic, deliberately corrupted text.
    low_quality_texts = [" | ".join(words(rng, 80)) for _ in range(60)]
    injected_rows = [
        (300, clean_texts[0]),
        (301, replace_random_words(rng, clean_texts[1], 1)),
        (
            302,
            f"{generate_text(rng, 9)} {replace_random_words(rng, benchmark_item, 4)}",
        ),
    ]
    docs_df = make_documents(
        spark,
        [
            *enumerate(clean_texts + low_quality_texts),
            *injected_rows,
            (5, clean_texts[5]),
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id < 160)) for doc_id in range(220)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    segments_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    remaining_ids = sorted([*range(220), 5, 300, 301, 302])
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [range(160, 220), [0, 5], [301], [302]]
    ):
        for removed_id in removed_ids:
            remaining_ids.remove(removed_id)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert (
            stage_df.columns == docs_df.columns
            and sorted(row["doc_id"] for row in records(stage_df)) == remaining_ids
        )
    assert (
        sorted({segment["doc_id"] for segment in records(segments_df)}) == remaining_ids
    )
