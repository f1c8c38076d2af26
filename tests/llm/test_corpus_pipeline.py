"""Tests for the pipeline on a synthetic corpus with one targeted case per stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import edited, generate_text, with_clashing_columns

ITEM = generate_text("item", 40)
FOOTER = "\n".join(generate_text(f"footer {line}", 6) for line in range(4))
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150, 600) for doc_id in range(100, 200)}
TOXIC_DOCS = {
    doc_id: f"grobble {generate_text(doc_id, 60, 600)} grobble and grobble"
    for doc_id in range(20)
}
SPECIAL_CASE_DOCS = {
    200: f"{generate_text(200, 50)}\n{FOOTER}",
    201: f"{generate_text(201, 50)}\n{FOOTER}",
    202: CLEAN_DOCS[100],
    203: edited(CLEAN_DOCS[101], 1, 1),
    204: f"{generate_text(204, 50)} {ITEM}",
    205: None,
    206: "",
    None: generate_text("no id", 30_000),
}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_snapshot(spark, data_dir, texts, benchmark_item=ITEM) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            ["web", "books", None][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (rows, SCHEMA),
        "labels": (
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(5, 180)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, benchmark_item)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = CLEAN_DOCS | TOXIC_DOCS | SPECIAL_CASE_DOCS
    data_dir = write_snapshot(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = with_clashing_columns(docs.unionByName(docs.filter("doc_id = 150")))
    dropped_ids = {
        "toxicity": set(TOXIC_DOCS),
        "line_dedup": {202},
        "near_dedup": {203},
        "decontamination": {204},
    }
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs, remaining_ids = (
            spark.read.parquet(f"{data_dir}/{name}"),
            remaining_ids - dropped_ids[name],
        )
        assert docs.dtypes == expected_dtypes
        assert {row["doc_id"] for row in docs.collect()} == remaining_ids

    changed = [
        (row["text"], row["n_chars"])
        for row in docs.collect()
        if row["text"] != texts[row["doc_id"]]
    ]
    assert changed == [(generate_text(201, 50), len(generate_text(201, 50)))]
    assert docs.count() == len(remaining_ids)
    positions = (
        corpus_pipeline.mix_to_target_weights(spark, docs, data_dir)
        .select("slot", "block_offset")
        .collect()
    )
    assert (
        positions == sorted(set(positions)) and len(positions) > len(remaining_ids) / 2
    )


def test_line_dedup_removes_inline_passage_and_drops_near_duplicate_entirely(
    spark, tmp_path
):
    passage = generate_text("passage", 55)
    prefix = generate_text("before", 60)
    suffix = generate_text("after", 60)
    source_text = f"{generate_text(1, 70)} {passage} end"
    quoting_text = f"{prefix} {passage} {suffix}"
    data_dir = write_snapshot(
        spark,
        tmp_path,
        {1: source_text, 2: quoting_text, 3: edited(quoting_text, 1, 1)},
    )
    cleaned = corpus_pipeline.remove_repeated_lines(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [(1, source_text), (2, f"{prefix} {suffix}")]
    ]
    assert sorted(cleaned.select("doc_id", "text", "n_chars").collect()) == expected


def test_multiline_benchmark_item_is_detected_after_line_dedup(spark, tmp_path):
    item = f"{generate_text('opening', 15)}\n{ITEM}\n{generate_text('closing', 15)}"
    texts = {
        doc_id: f"{generate_text(doc_id, 80)} {item} {generate_text(-doc_id, 80)}"
        for doc_id in (1, 2)
    }
    data_dir = write_snapshot(spark, tmp_path, texts, item)
    cleaned = corpus_pipeline.remove_repeated_lines(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert dict(cleaned.select("doc_id", "text").collect()) == texts
    assert (
        corpus_pipeline.remove_benchmark_leaks(spark, cleaned, data_dir).collect() == []
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_snapshot(spark, tmp_path, {})).collect() == []
    )


def test_retains_most_sample_documents_without_duplicates(spark, sample_dir):
    result = corpus_pipeline.run(spark, sample_dir)
    num_rows, num_ids, num_texts = result.agg(
        F.count("*"), F.count_distinct("doc_id"), F.count_distinct("text")
    ).first()
    assert num_rows == num_ids == num_texts
    assert (
        0.6
        <= num_rows / spark.read.parquet(f"{sample_dir}/documents.parquet").count()
        <= 0.9
    )
