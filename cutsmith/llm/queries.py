"""Queries that run the corpus operators on full tables with production settings, each as ``f(spark, data_dir)``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from cutsmith.llm.decontamination import find_contamination
from cutsmith.llm.exact_dedup import find_exact_duplicates
from cutsmith.llm.extraction import extract_main_text, train_extractor
from cutsmith.llm.jaccard_join import find_similarity_groups
from cutsmith.llm.licences import find_licences, train_default_licence_model
from cutsmith.llm.line_dedup import drop_repeated_lines
from cutsmith.llm.packing import tokenize_and_split, pack_sequences
from cutsmith.llm.page_layouts import generate_training_pages
from cutsmith.llm.passages import drop_repeated_passages
from cutsmith.llm.quality import clean_documents
from cutsmith.llm.secret_scan import (
    PATTERNS,
    scan_secrets,
    generate_training_samples,
    train_randomness,
)
from cutsmith.llm.token_store import TokenStore, write_token_store
from cutsmith.llm.tokens import Encoder, vocabulary_file
from cutsmith.runtime import new_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, train_extractor(generate_training_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with the failing lines removed."""
    return clean_documents(read_table(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the full pattern matches."""
    docs = read_table(spark, data_dir)
    patterns = [replace(pattern, whole_match=True) for pattern in PATTERNS]
    scanned = scan_secrets(
        docs, train_randomness(generate_training_samples(docs)), patterns
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return scanned.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families, sorted and comma-separated, and the matching paragraphs."""
    annotated = find_licences(
        read_table(spark, data_dir), train_default_licence_model(spark)
    )
    families = array_join(sort_array(array_distinct("licences.family")), ",")
    return annotated.select(
        "doc_id",
        families.alias("families"),
        size("licences").alias("n_notices"),
        "licences",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    return drop_repeated_passages(read_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similarity_groups(read_table(spark, data_dir), count_links=True)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have an exact or near duplicate earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a token store, read them back via the index, and return offsets, lengths and checksums."""
    docs = read_table(spark, data_dir)
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        docs, Encoder(spark, vocabulary_file("byte_bpe_50k.json")), store_path
    )
    stored = TokenStore.open(spark, store_path).read(docs)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and its position in a packed sequence of at most 2048 tokens."""
    chunks = tokenize_and_split(
        read_table(spark, data_dir),
        Encoder(spark, vocabulary_file("word_bpe_49k.json")),
    )
    return pack_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram overlap with the benchmark: matched words, items and contamination flag."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from that group."""
    return find_exact_duplicates(read_table(spark, data_dir))
