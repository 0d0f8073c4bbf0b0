"""Queries that run each operator with its production settings on the corpus in a data directory."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from evenkeel.llm import (
    alignment,
    chat,
    decontamination,
    digests,
    language,
    mixing,
    pii,
    search,
    sharding,
    simhash,
    toxicity,
)
from evenkeel.llm.chat import unescape
from evenkeel.llm.scoring import score_documents
from evenkeel.llm.substrings import remove_duplicate_substrings
from evenkeel.llm.tasks import make_arrow_mapper, iter_rows, settle
from evenkeel.llm.vocabularies import Vocabulary
from evenkeel.sources.tables import read_table

# The classifier chain predicts spam first. A quality label of 0 marks a document as spam.
TOXICITY_CHAIN = ("spam", "toxic")
REJECTED_CATEGORIES = ("toxic",)
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SHARDS = 8
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
RESULTS_PER_ITEM = 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return doc_fold.eqNullSafe(fold)


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train the toxicity classifier chain on the labelled documents in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - col("quality")
    )
    return toxicity.train_chain(read_documents(spark, data_dir), labels, TOXICITY_CHAIN)


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized data mix, cycling through the source weights 5, 2 and 1."""
    weights = mixing.cycling_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, max_epochs=MAX_EPOCHS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    scores = toxicity.category_probabilities(train_toxicity_chain(spark, data_dir))
    scored = read_documents(spark, data_dir).select("doc_id", scores.alias("scores"))
    return scored.select(
        "doc_id",
        (col("scores.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        *(
            col("scores")[name].alias(f"{name}_probability")
            for name in TOXICITY_CHAIN[::-1]
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    return plan_weighted_mix(read_documents(spark, data_dir)).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed word count and a checksum of its deduplicated text.

    A passage is removed when it duplicates one in an earlier document.
    """
    deduped = remove_duplicate_substrings(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def score_edit_similarity(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare the similarity digest of ``text`` with those of ``edited`` and ``next_text``.

    All three columns come from ``versions``. Features are ranked by their rarity in ``docs``.
    """
    ranks = digests.rarity_ranks(digests.entropy_histogram(docs))
    with_digests = versions.withColumn(
        "made", digests.similarity_digests(ranks, "text", "edited", "next_text")
    )
    text_digest, edited_digest, next_digest = (col("made")[i] for i in range(3))
    return with_digests.select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        text_digest.alias("fingerprint"),
        edited_digest.alias("edited_fingerprint"),
        digests.likeness(text_digest, edited_digest).alias("near_edited"),
        digests.likeness(text_digest, next_digest).alias("near_next"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and position within it. Shards are balanced by byte size.

    Identical texts are co-located, unless they alone would overflow a shard, in which case they
    are spread across shards and flagged as ``scattered``.
    """
    records = settle(
        read_documents(spark, data_dir).select(
            "doc_id",
            sharding.record_size().alias("size"),
            crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
            xxhash64(coalesce("text", lit(""))).alias("text_hash"),
        )
    )
    shard_keys = {"group": "text_hash", "record": col("doc_id")}
    slot_map = sharding.balance_shards(records, SHARDS, size=col("size"), **shard_keys)
    sharded = sharding.with_shard_position(
        sharding.assign_shards(records, slot_map, **shard_keys)
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        slot_map.is_scattered(col("text_hash")).alias("scattered"),
        lit(slot_map.version).alias("map_version"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_rule_matches(kind: str) -> Column:
        return size(F.filter("ruled", lambda span: span.kind == kind)).cast("bigint")

    docs = read_documents(spark, data_dir)
    detections = docs.select(
        "doc_id", pii.detect_pii(pii.train_detector(docs)).alias("found")
    )
    return detections.withColumn(
        "ruled", F.filter("found", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *(count_rule_matches(kind).alias(f"n_{kind}") for kind in pii.RULE_KINDS),
        sha2(format_spans(col("ruled")), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, read_benchmark(spark, data_dir))
    return marked.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        array_min("matches.distance").alias("least_distance"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a CRF, holding out a fifth from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    prediction = language.identify_language(
        language.train_language_crf(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-gram log10 probability, holding out a seventh from training."""
    scores = score_documents(read_documents(spark, data_dir), training=~_in_fold(7, 2))
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment metrics for two tokenizers, with a checksum of the groups."""
    vocab_a, vocab_b = (
        Vocabulary.load(file, tokenizer_dir) for file in ALIGNED_TOKENIZERS
    )
    corpus = alignment.tokenize(read_documents(spark, data_dir), vocab_a, vocab_b)
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    aligned = alignment.align(
        corpus, alignment.count_links(corpus), [*metric_cols, "notation"]
    )
    checksum = when(col("n_groups") > 0, sha2("notation", 256)).otherwise("")
    return aligned.select("doc_id", *metric_cols, checksum.alias("groups_sha256"))


def retrieve_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring documents for each benchmark item."""
    index = search.build_index(read_documents(spark, data_dir))
    return search.search(index, read_benchmark(spark, data_dir), RESULTS_PER_ITEM)


def conversation_checksums(
    turns: DataFrame, part_bytes: int = chat.PART_BYTES
) -> DataFrame:
    """Format conversations, then parse the output to count and checksum turns and loss text.

    Checksums are order-dependent, so each conversation is hashed incrementally, part by part.
    """
    template = chat.ChatTemplate()
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(iter_rows(batches), lambda row: row[0]):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            total_chars = 0
            for _, text, spans in parts:
                parsed = template.parse(text)
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in parsed).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed)
                loss_chars += len(loss_text)
                total_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    formatted = chat.format_conversations(turns, template, part_bytes=part_bytes)
    ordered = chat.order_conversation_parts(formatted).select(
        "conv_id", "text", "loss_spans"
    )
    return ordered.mapInArrow(make_arrow_mapper(compute_checksums, schema), schema)
