"""Jobs that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.archive import Archive, describe_pages
from musterbook.llm.common.frames import frugal, stage_step
from musterbook.llm.decontamination import flag_contaminated
from musterbook.llm.embeddings import embedding_components
from musterbook.llm.hard_negatives import mine_hard_negatives
from musterbook.llm.lexical_search import index_documents, search
from musterbook.llm.lines import remove_similar_lines
from musterbook.llm.mixing import MixConfig, cycling_weights, mix_sources
from musterbook.llm.neighbours import index_vectors, nearest_neighbours
from musterbook.llm.sharding import interleave_into_shards
from musterbook.llm.simhash import simhash_components
from musterbook.llm.substrings import remove_repeated_passages
from musterbook.llm.subword_softmax import SubwordModel
from musterbook.llm.token_counts import count_tokens, length_histogram
from musterbook.llm.toxicity import score_toxicity, train_toxicity
from musterbook.llm.warc import read_warc_files, write_warc_files
from musterbook.operators.joins import join_on
from musterbook.workspace import resolve_output_folder, release

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SUBSTRING_DEDUP_WINDOW = 20
COSINE_THRESHOLD = 0.98
MIX_CONFIG = MixConfig(cycling_weights(5, 2, 1), budget=1.5, max_epochs=2)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER = "byte_bpe_50k.tiktoken"
SEARCH_RESULTS, NEIGHBOURS = 50, 10

# Vectors whose id is divisible by these values are used as queries and anchors, respectively.
QUERY_STEP, ANCHOR_STEP = 100, 50

# Placeholder, since the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: documents, labels, benchmark, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of ``doc_id`` values whose labels are held out of training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the documents whose labels are not held out."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, data_dir), TOXICITY_THRESHOLD
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shards balanced by row count and stratified by source."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", size, F.crc32(content).alias("crc")
    )
    return interleave_into_shards(doc_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of earlier lines from each document."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    components = simhash_components(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and remaining text digest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), SUBSTRING_DEDUP_WINDOW
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    mix = mix_sources(
        stage_step(doc_sizes, "sizes"), F.array("source"), F.col("size"), MIX_CONFIG
    )
    docs_with_quotas = join_on(mix.documents, F.broadcast(mix.quotas), ["source"])
    return docs_with_quotas.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with the totals, quantile and truncated total at each length."""
    return length_histogram(
        count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and identify the item."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "item_id", "similarity", "leak_start", "leak_end"
    )


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages, export the archive as WARC files, then read the files back and summarize each page."""
    folder = resolve_output_folder(spark, output_dir, "warc_archive")
    archive = Archive(spark, f"{folder}/archive")
    archive.store_pages(read_table(spark, data_dir, "pages"), UNKNOWN_CAPTURE_TIME)
    with frugal(spark):
        write_warc_files(archive.records(), f"{folder}/warc")
    return describe_pages(read_warc_files(spark, f"{folder}/warc"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25."""
    index = stage_step(
        index_documents(read_table(spark, data_dir, "documents")), "term-index"
    )
    ranked = search(index, read_table(spark, data_dir, "benchmark"), SEARCH_RESULTS)
    release(index)
    return ranked


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query vector's nearest neighbours among all other vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = index_vectors(vectors)
    neighbours = nearest_neighbours(
        index, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS
    )
    release(index.pages)
    return neighbours


def build_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for each anchor from all labelled vectors."""
    return mine_hard_negatives(vectors, F.col("vec_id") % ANCHOR_STEP == 0)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) training triplets from the embeddings table."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


JOBS = (
    toxicity_scores,
    stratified_shards,
    fuzzy_line_dedup,
    simhash_near_dedup,
    substring_dedup,
    embedding_near_dedup,
    source_mix,
    token_length_histogram,
    benchmark_contamination,
    warc_archive,
    ranked_search,
    vector_neighbours,
    hard_negatives,
)
