"""Corpus jobs over a directory of Parquet tables: ``documents``, plus ``labels`` or ``benchmark`` where needed.

Each job applies one operator to all documents using the standard corpus build settings. It returns one row per
document, with large outputs replaced by digests so that two builds can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    trim,
)

from linepulse.llm.bpe import BytePairCodec
from linepulse.llm.columns import document_id, document_text, normalize_whitespace
from linepulse.llm.decontamination import find_contamination
from linepulse.llm.exact_dedup import find_exact_duplicates
from linepulse.llm.learning import TrainingExamples, sample_examples
from linepulse.llm.licences import scan_licences
from linepulse.llm.quality import QualityModel, score_quality
from linepulse.llm.sharding import shard_documents
from linepulse.llm.simhash import find_near_duplicates
from linepulse.llm.substring_dedup import remove_duplicate_substrings
from linepulse.llm.token_files import write_token_files
from linepulse.llm.toxicity import ToxicityModel, score_toxicity
from linepulse.sources.tables import table_path
from linepulse.sources.workspace import Workspace

SHARDS = 16
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
# Label -> (number of folds that ids are hashed into, fold held out from training).
FOLDS = {"quality": (5, 0), "toxic": (3, 1)}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the document to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, returning each document's word counts and a digest of the words kept."""
    kept_sha256 = sha2(trim(normalize_whitespace(col("text"))), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its Dice coefficient and all detected licences."""
    matches = scan_licences(read_corpus_table(spark, data_dir))
    return matches.select(
        "doc_id", "licence", "dice", array_join("licences", ",").alias("licences")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the items it matches, and whether it is too contaminated to train on."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by row count, co-locating identical texts.

    ``size`` includes a trailing separator. ``law`` names the balancing metric. ``grown_shard`` is null because a
    document's assignment with 17 shards cannot be derived from its assignment with 16.
    """
    return shard_documents(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (col("text_bytes") + 1).alias("size"),
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write the corpus as token files under ``tokens/``, then read them back and summarise each document."""
    tokens_dir = Workspace.at(spark, output_dir).path("tokens")
    token_store = write_token_files(
        read_corpus_table(spark, data_dir), tokens_dir, tokenizer_path, END_ID
    )
    stored_documents = token_store.documents(packed=True)
    return stored_documents.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels.quality``, excluding the held-out fold, and score every document."""
    model = QualityModel.fit(load_training_examples(spark, data_dir, "quality"))
    return score_quality(read_corpus_table(spark, data_dir), model).select(
        *_prediction_columns("quality", QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels.toxic``, excluding the held-out fold, then score each document and count toxic sentences."""
    model = ToxicityModel.fit(load_training_examples(spark, data_dir, "toxic"))
    scored = score_toxicity(read_corpus_table(spark, data_dir), model)
    return scored.select(
        *_prediction_columns("toxic", TOXICITY_THRESHOLD),
        size("sentences").alias("n_offending")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str = RANKS_FILE
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return encode_and_decode(read_corpus_table(spark, data_dir), ranks_path).drop("ids")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints over 3-word shingles and cluster documents linked by Hamming distance <= 3."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def encode_and_decode(documents: DataFrame, ranks_path: str = RANKS_FILE) -> DataFrame:
    """Return each document's token ``ids``, token count and digests for verifying the round trip."""
    round_trip = BytePairCodec(documents.sparkSession, ranks_path).round_trip(
        document_text()
    )
    return documents.select(document_id(), round_trip.alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2("trip.packed", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def load_training_examples(
    spark: SparkSession, data_dir: str, label: str
) -> TrainingExamples:
    """Load a bounded sample of the documents that have this label, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(label))
    return sample_examples(
        read_corpus_table(spark, data_dir),
        labels.select("doc_id", col(label).alias("label")),
    )


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold = FOLDS[label]
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        held_out_fold
    )


def _prediction_columns(label: str, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", _is_held_out(label).alias("held_out"), "score", predicted]
