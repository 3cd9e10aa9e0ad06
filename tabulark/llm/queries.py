"""One job per corpus operator. Each runs on a full table with production settings and returns row-level results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.bpe import BytePairCodec
from tabulark.llm.capture_index import (
    capture_prefix,
    find_captures,
    resolve_revisits,
    write_index,
)
from tabulark.llm.chat_format import format_chats
from tabulark.llm.clustering import cluster_vectors, quantize
from tabulark.llm.conversation_repair import repair_conversations
from tabulark.llm.conversations import SegmentSize
from tabulark.llm.edit_search import EditCosts
from tabulark.llm.exact_dedup import find_exact_duplicates
from tabulark.llm.language_id import LanguageTrainingConfig, train_language_model
from tabulark.llm.main_text import ContentTrainingConfig, train_content_model
from tabulark.llm.packing import pack
from tabulark.llm.pieces import split_into_pieces
from tabulark.llm.quality import (
    QualityThresholds,
    QualityTrainingConfig,
    train_quality_model,
)
from tabulark.llm.segmentation import load_word_frequencies, count_words
from tabulark.llm.sharding import assign_shards
from tabulark.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicates
from tabulark.llm.storage import read_table, materialize, vocabulary_path
from tabulark.llm.subvectors import PageLayout
from tabulark.llm.text import or_empty
from tabulark.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tabulark.llm.warc import payload_digest, read_records, write_archives
from tabulark.runtime import make_unique_path, repartition_if_needed

ROW_OVERHEAD_BYTES = 8
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, keep: str = "largest", ignore_case: bool = True
) -> DataFrame:
    """Return the canonical copy and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep, ignore_case
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    original: str = "largest",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to indexed WARC archives, read each back via the index, and return its payload size and digest.

    `output_dir` must be a new directory. Digests are computed from the bytes read, not taken from the headers.
    """
    archive_dir = output_dir or make_unique_path(spark, "archived_pages")
    written = write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, original, min_revisit_bytes
    )
    write_index(written, archive_dir)
    captures = find_captures(
        written.select(capture_prefix("url", "record_id").alias("prefix")), archive_dir
    )
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": payload_digest(F.col("payload")),
    }
    records = materialize(
        read_records(captures, archive_dir).withColumns(payload_stats).drop("payload"),
        "record-digests",
    )
    return resolve_revisits(records, records, list(payload_stats)).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def page_main_texts(
    spark: SparkSession,
    data_dir: str,
    training: ContentTrainingConfig = ContentTrainingConfig(),
) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = train_content_model(pages, training).extract("html").alias("text")
    return (
        repartition_if_needed(pages)
        .select("page_id", "url", text)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    training: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(docs.where(~held_out), training)
    predictions = repartition_if_needed(docs.select("doc_id", "text")).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        "found.score",
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot. Shards have equal row counts and are stratified by source.

    Shards are split by row count, so adding one would move rows between all of them and `grown_shard` is null.
    """
    text_bytes = or_empty("text").cast("binary")
    extra_columns = {
        "size": F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES,
        "text_crc32": F.crc32(text_bytes),
    }
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"), n_shards, seed, extra_columns
    )
    return assignments.selectExpr(
        "doc_id",
        *extra_columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard"
    )


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate component."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    thresholds: QualityThresholds = QualityThresholds(),
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Count each document's words, symbols and repetitions, and score it with a model trained on `labels`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"), training)
    return (
        repartition_if_needed(docs)
        .select("doc_id", model.assess("text", thresholds).alias("found"))
        .select("doc_id", "found.*")
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenise all documents, split the long ones, and pack the pieces into as few sequences as possible."""
    return packing_plan(
        read_table(spark, data_dir, "documents"), tokenizer, capacity, end_id
    )


def packing_plan(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Assign each piece a sequence and offset. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = split_into_pieces(docs, vocabulary_path(tokenizer), capacity, end_id)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def token_round_trips(
    spark: SparkSession, data_dir: str, ranks: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(ranks))
    docs = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "length(trip.ids) div 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    examples_path: str | None = None,
    ranks: str = "byte_bpe_50k.tiktoken",
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to a word-based classifier.

    The vocabulary is built from the page texts and the tokens in `ranks`. `examples_path` is a Parquet table of
    training examples with `url` and `blocked` columns; if it is omitted, a few seed words provide weak labels.
    """
    pages = read_table(spark, data_dir, "pages")
    word_counts = count_words(
        repartition_if_needed(pages.select("html")),
        F.regexp_replace("html", "<[^<>]*+>", " "),
    )
    examples = spark.read.parquet(examples_path) if examples_path else None
    return classify_urls(
        pages,
        word_counts,
        URL_RULES,
        examples,
        load_word_frequencies(vocabulary_path(ranks)),
    )


def repaired_conversations(
    spark: SparkSession,
    data_dir: str,
    costs: EditCosts = EditCosts(),
    size: SegmentSize = SegmentSize(),
) -> DataFrame:
    """Count each conversation's errors and return its turns after the minimum-cost edits that make it well-formed."""
    return repair_conversations(
        read_table(spark, data_dir, "conversations"), costs, size
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, size: SegmentSize = SegmentSize()
) -> DataFrame:
    """Format each conversation as ChatML, with turn spans and a loss mask over the assistant messages."""
    return format_chats(read_table(spark, data_dir, "conversations"), size=size)


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 40,
    n_rounds: int = 5,
    seed: int = 2,
    dimensions: int = 64,
    scale: int = 256,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Return each valid embedding's cluster, squared distance, cluster and total inertia, and centroid digest."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), dimensions, scale)
    result = cluster_vectors(vectors, n_clusters, n_rounds, seed, layout)
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    clusters = result.clusters.select("cluster", "cluster_inertia", "inertia", digest)
    assignments = result.assignments.join(F.broadcast(clusters), "cluster")
    return assignments.select(
        F.col("id").alias("vec_id"), "cluster", "distance", *clusters.columns[1:]
    )


JOBS = (
    exact_duplicate_groups,
    archived_pages,
    page_main_texts,
    document_languages,
    document_shards,
    near_duplicate_components,
    document_quality,
    packed_documents,
    token_round_trips,
    url_verdicts,
    repaired_conversations,
    formatted_chats,
    embedding_clusters,
)
