"""Jobs that run the operators with production settings on the tables in a directory. Each returns a compact report.

The tables are `documents`, `labels`, `embeddings` and `pages`. The SQL constants are independent reference
implementations of the corresponding jobs, in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from opinionflow.llm.exact_dedup import mark_exact_duplicates
from opinionflow.llm.licenses import scan_licenses
from opinionflow.llm.mixing import compute_damped_weights, schedule_sources
from opinionflow.llm.packing import split_into_pieces, pack_pieces
from opinionflow.llm.repeats import remove_repeats
from opinionflow.llm.scratch import materialize
from opinionflow.llm.simhash import near_duplicate_components
from opinionflow.llm.token_files import read_token_files, write_token_files
from opinionflow.llm.tokenizing import tokenize, tokenizer_path
from opinionflow.llm.toxicity import ToxicityModel, fit_toxicity
from opinionflow.llm.vector_search import (
    build_approximation_index,
    quantize_embeddings,
    search,
)
from opinionflow.llm.warc import read_warc, write_warc
from opinionflow.sources.storage import output_folder
from opinionflow.sources.tables import table_path

END_ID = 2
SEQUENCE_TOKENS = 1024
QUERY_STRIDE = 50

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a table without enforcing a schema; each operator selects the columns it needs."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, quantized at a scale of 256."""
    vectors = quantize_embeddings(read_corpus_table(spark, sf_dir, "embeddings"), 256)
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return search(
        materialize(build_approximation_index(vectors)), queries, 5, skip_own_id=True
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of a deterministic 20% of the documents for evaluation."""
    return fit_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score and whether its label was held out from training."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_model(spark, docs, sf_dir).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, the largest in the group."""
    return mark_exact_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component within Hamming distance 2."""
    return near_duplicate_components(read_corpus_table(spark, sf_dir, "documents"))


def token_file_index(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, read them back and report each document's offset and checksum."""
    output_path = output_folder(spark, "token_files", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    write_token_files(
        tokenize(docs, tokenizer_path("word_bpe_49k.json"), END_ID), output_path
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def declared_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document's text."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents"))


def web_archive_index(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, read them back and report each page's record."""
    output_path = output_folder(spark, "web_archive", output_dir)
    write_warc(read_corpus_table(spark, sf_dir, "pages"), output_path)
    records = read_warc(spark, output_path)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and report each document's removal counts and remaining-text digest."""
    cleaned = remove_repeats(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text"), 100
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def build_document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a sequence, each with an `ids_crc32` checksum."""
    tokens = tokenize(docs, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return split_into_pieces(tokens, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens and return each piece's position."""
    return pack_pieces(
        build_document_pieces(read_corpus_table(spark, sf_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights large sources, and whether it is selected."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_damped_weights(docs))
