"""Run each corpus operator on the full tables in a data directory, with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.frames import ensure_parallelism
from windlass.llm.collocations import mine_collocations
from windlass.llm.decontamination import (
    benchmark_overlaps,
    flag_contaminated,
    item_groups,
)
from windlass.llm.labels import HoldOut, with_predictions
from windlass.llm.near_duplicates import near_duplicate_groups
from windlass.llm.neighbours import nearest_neighbours
from windlass.llm.packing import pack_documents
from windlass.llm.quality import text_statistics, train_quality_model
from windlass.llm.secret_scans import (
    BARE_TOKEN_DETECTOR,
    BASE_DETECTORS,
    LIVE,
    OwnershipPolicy,
    scan_secrets,
)
from windlass.llm.sharding import document_bytes, shard_documents
from windlass.llm.surrogates import replace_personal_data
from windlass.llm.token_counts import token_count
from windlass.llm.toxicity import ToxicityModel, train_toxicity_model
from windlass.llm.vector_codes import (
    compress_vectors,
    train_codebooks,
    with_group_errors,
)
from windlass.llm.vocabulary import resolve_tokenizer_path
from windlass.llm.web_archives import read_records, resolve_revisits, write_packages
from windlass.storage import materialize, scratch_folder

logger = logging.getLogger(__name__)

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_HOLD_OUT = HoldOut(modulus=5, remainder=0)
QUALITY_HOLD_OUT = HoldOut(modulus=3, remainder=1)
QUERY_SAMPLE_INTERVAL = 50
NUM_SHARDS = 24
SURROGATE_KEY_SETTING = "spark.windlass.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = TOXICITY_HOLD_OUT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def source_ownership() -> OwnershipPolicy:
    """Return a policy with each source as an owner and each (source, lang) as a repository."""
    return OwnershipPolicy(repository=F.struct("source", "lang"), owner="source")


def piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's layout, a CRC32 of its token ids, and any ``extra_columns``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    layout_columns = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *layout_columns, *extra_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a fifth for evaluation."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    return with_predictions(
        _read_documents(spark, data_dir).select("doc_id", score), TOXICITY_HOLD_OUT
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, spans, and number of likely live credentials.

    ``base_sha256`` hashes the spans found by pattern matching alone; ``spans`` lists all of them. A
    span covers the full match, so for an assignment it starts at the keyword.
    """

    def to_full_match(finding: Column) -> Column:
        other_fields = [
            finding[name].alias(name) for name in ("order", "end", "kind", "verdict")
        ]
        return F.struct(finding["match_start"].alias("start"), *other_fields)

    def count_findings(field: str, value: str) -> Column:
        return F.size(
            F.filter("findings", lambda finding: finding[field] == value)
        ).cast("long")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != BARE_TOKEN_DETECTOR.kind
    )
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents"), source_ownership()
    )
    matches = F.sort_array(F.transform("findings", to_full_match))
    return scanned_df.withColumn("findings", matches).select(
        "doc_id",
        *[
            count_findings("kind", detector.kind).alias(f"n_{detector.kind}")
            for detector in BASE_DETECTORS
        ],
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", LIVE).alias("n_live"),
        F.array_join("findings.verdict", ",").alias("verdicts"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back. A corrupt record fails the query."""
    with scratch_folder(spark, "web-archives") as folder:
        write_packages(read_table(spark, data_dir, "pages"), folder.path)
        records = resolve_revisits(read_records(spark, folder.path))
    valid_df = records.filter(
        F.assert_true(F.col("error").isNull(), F.col("error")).isNull()
    )
    return valid_df.drop("url", "error")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = benchmark_overlaps(_read_documents(spark, data_dir), benchmark)
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, overlaps, item_groups(benchmark))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality, holding out a third from training."""
    statistics = text_statistics("text").alias("statistics")
    features_df = materialize(
        _read_documents(spark, data_dir).select("doc_id", statistics), "statistics"
    )
    labels = QUALITY_HOLD_OUT.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    score = train_quality_model(features_df, labels).score("statistics").alias("score")
    return with_predictions(features_df.select("doc_id", score), QUALITY_HOLD_OUT)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed ``TOKEN_LIMIT``."""
    counts_df = _read_documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(
            spark, "text", resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
        ).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences with the corpus's source mixture and return the pieces."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    return piece_checksums(pack_documents(documents, tokenizer_path, run_tokens=1))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replacements.

    The key is read from ``spark.windlass.surrogates.secret``. If it is unset, a public trial key is
    used, and anyone can reverse the surrogates by brute force.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set; the surrogates are not secret", SURROGATE_KEY_SETTING
        )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, key or "public trial key", "n_replaced")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).drop("digest")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=5
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts ``a``, ``l``, ``r`` and ``n``."""
    column_renames = {
        "occurrences": "a",
        "first_part": "l",
        "rest": "r",
        "all_words": "n",
    }
    return mine_collocations(_read_documents(spark, data_dir)).withColumnsRenamed(
        column_renames
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 16-byte codes and report the error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    codes = materialize(compress_vectors(vectors, codebooks), "vector-codes")
    return with_group_errors(codes, "label", "label_error").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size and checksum the sharded text.

    ``law`` names the balancing criterion. Size-balanced shards cannot grow in place, so
    ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(documents, NUM_SHARDS).select(
        "doc_id",
        document_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))
