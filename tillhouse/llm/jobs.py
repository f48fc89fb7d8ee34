"""Jobs that run each corpus operator with default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.dedup.lines import deduplicate_lines
from tillhouse.llm.dedup.simhash import find_near_duplicate_groups
from tillhouse.llm.importance import fit_log_ratios, importance_resample
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.search.histogram_top_k import exact_top_k
from tillhouse.llm.search.prefix_forest import find_approximate_neighbours
from tillhouse.llm.secrets.scan import fit_secret_model, scan_secrets
from tillhouse.llm.tokens.files import resolve_tokenizer_path
from tillhouse.llm.tokens.packing import pack_documents
from tillhouse.llm.tokens.sentence_pieces import encode_pieces
from tillhouse.operators.screening import bloom_filtered_lookup

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTISATION_SCALE = 64
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# DuckDB SQL equivalent of ``exact_neighbours``, assuming unique ids and vectors of equal dimension.
EXACT_NEIGHBOURS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({QUANTISATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_inner_product(asked.steps, offered.steps)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, exactly or within one edit per 16 characters."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight and whether it is selected for a high-quality sample.

    The target set is the documents labelled high-quality and non-toxic. The sampling fraction is the
    fraction of labels that meet those criteria; with no labels, every document is selected.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_target = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    target_ids = (
        labels.filter(is_target)
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .distinct()
    )
    target = bloom_filtered_lookup(
        docs.select("doc_id", "text"), target_ids, ["doc_id"], "semi"
    )
    sample_fraction = labels.agg(
        F.coalesce(F.avg(is_target.cast("int")), F.lit(1.0))
    ).first()[0]
    return importance_resample(
        docs, fit_log_ratios(target, docs), round(sample_fraction * docs.count())
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th id, using a prefix forest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_approximate_neighbours(
        _select_queries(embeddings), embeddings, NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its component, linking at Hamming distance up to 4."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the encoding is lossless."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return encoded.select(
        "doc_id", "ids", F.array_size("ids").alias("tokens"), "lossless"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, with a quarter of the documents ``held_out`` from model training.

    A document with a null id is in neither split: it is excluded from training and ``held_out`` is null.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    return build_packing_plan(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning the candidate count and the locations of detected secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    scanned = scan_secrets(docs, fit_secret_model(docs))
    return scanned.select(
        "doc_id",
        (F.size("secrets") > 0).alias("has_secret"),
        "candidates",
        "secrets",
        "redacted",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours by integer inner product for every 20th id, quantising in steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        _select_queries(embeddings), embeddings, NUM_NEIGHBOURS, QUANTISATION_SCALE
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk with its token ids and their checksum."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _select_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
