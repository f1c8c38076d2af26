"""Text operators as `(spark, data_dir)` queries over a snapshot, with reference DuckDB SQL for their exact columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.llm.decontamination import with_leaks
from starmere.llm.language_model import score_texts
from starmere.llm.licenses import format_span_labels, with_licenses
from starmere.llm.line_dedup import remove_repeated_passages, remove_repeated_runs
from starmere.llm.mixing import compute_capped_weights, with_mix_slots
from starmere.llm.near_dedup import find_near_duplicate_groups
from starmere.llm.rows import text_or_empty
from starmere.llm.shingle_sets import ShingleSimilarity
from starmere.llm.toxicity import REJECT_THRESHOLD, fit_toxicity, with_toxicity
from starmere.llm.url_filter import UrlRule, fit_url_model, with_url_verdicts
from starmere.llm.url_labels import build_seed_labels
from starmere.sources.snapshot import Snapshot
from starmere.storage.scratch import ScratchDirectory

# Allowlist and blocklist for the sample crawl.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_A_TO_Z_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), {_A_TO_Z_SQL})"
_SPACED_WORDS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
# Bitwise CRC-32 of the ID's decimal string.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    [if(i % 8 = 0, ascii((doc_id::VARCHAR)[i // 8 + 1]), 0)::BIGINT FOR i IN range(8 * length(doc_id::VARCHAR))],
    lambda crc, digit: xor(xor(crc, digit) >> 1, (xor(crc, digit) & 1) * 3988292384), 4294967295))"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a trigram model trained on 90% of the documents."""
    return score_texts(
        _load_documents(spark, data_dir), is_training=_fold_index(10) != 0
    )


TOKEN_COUNT_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, {_ID_CHECKSUM_SQL} % 10 = 0 AS held_out, unnest(list_append({_SPACED_WORDS_SQL}, ' ')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    corpus AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS different FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
        sum(log10((coalesce(seen, 0) + 0.1) / (total + 0.1 * (different + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), corpus GROUP BY doc_id, held_out, total"""


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl's URL rules, falling back to a model trained on the seed labels."""
    pages = Snapshot(spark, data_dir).table("pages").select("page_id", "url")
    return with_url_verdicts(
        pages, fit_url_model(build_seed_labels(spark)), URL_RULES
    ).drop("url")


URL_RULE_MATCHES_SQL = f"""
    WITH rules(rule_host, rule_path) AS (
        VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
    parsed AS (
        SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_A_TO_Z_SQL}) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY page_id, host, path"""


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, then duplicate passages, keeping first occurrences and reporting the removals."""
    line_deduplicated = ScratchDirectory(spark).keep(
        remove_repeated_runs(_load_documents(spark, data_dir).select("doc_id", "text"))
    )
    deduplicated = remove_repeated_passages(line_deduplicated)
    return deduplicated.withColumns(
        {name: F.to_json(name) for name in ("removed_runs", "removed_passages")}
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the number of matched items and the best match's position."""
    annotated = with_leaks(
        _load_documents(spark, data_dir), Snapshot(spark, data_dir).table("benchmark")
    )
    best_match = F.try_element_at("leaks", F.lit(-1))
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "last_word")
        ),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose five-word shingles have Jaccard similarity of 0.85 or more."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), ShingleSimilarity(threshold=0.85)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_SPACED_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    common AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in the training order, capping each source's weight at the average."""
    metadata_columns = F.length(text_or_empty()).cast("bigint").alias(
        "n_chars"
    ), F.xxhash64("text").alias("text_hash")
    manifest = ScratchDirectory(spark).keep(
        _load_documents(spark, data_dir).select("doc_id", "source", *metadata_columns)
    )
    size = F.col("n_chars")
    mixed = with_mix_slots(
        manifest,
        compute_capped_weights(manifest, size),
        size=size,
        shuffle_by=["doc_id", "text_hash"],
    )
    return mixed.drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 25% of the documents from training."""
    documents = _load_documents(spark, data_dir)
    held_out = _fold_index(4) == 2
    model = fit_toxicity(
        documents, Snapshot(spark, data_dir).table("labels").filter(~held_out)
    )
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the MIT, Apache and GPL licenses in each document, and list all licenses its text matches."""
    name_spans = F.filter("license_spans", lambda span: span["is_name"])
    return with_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("bigint").alias("n_base"),
        F.array_min(name_spans["first_word"]).alias("first_word"),
        F.array_max(name_spans["first_word"]).alias("last_word"),
        format_span_labels(name_spans).alias("base_labels"),
        format_span_labels(F.col("license_spans")).alias("labels"),
        F.col("license_coverage").alias("score"),
    )


LICENSE_NAMES_SQL = rf"""
    WITH names(phrase, label) AS (
        VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
            (['general', 'public', 'license'], 'gpl')),
    split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    runs AS (
        SELECT doc_id, place, [word, lead(word) OVER ahead, lead(word, 2) OVER ahead] AS run
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
    places AS (SELECT doc_id, place, label FROM runs JOIN names ON run[1] = phrase[1] AND run[:len(phrase)] = phrase)
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id"""


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("documents")


def _fold_index(num_folds: int) -> Column:
    """Assign each document to a fold by hashing only its ID, so assignments stay stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
