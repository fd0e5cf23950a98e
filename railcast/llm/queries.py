"""Corpus job entry points. Each runs one operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.byte_pairs import BytePairEncoder
from railcast.llm.conversation_repair import repair_conversations
from railcast.llm.embedding_dedup import cluster_embeddings
from railcast.llm.exact_dedup import find_exact_duplicates
from railcast.llm.jaccard_join import cluster_similar_documents
from railcast.llm.lexical_search import LexicalIndex
from railcast.llm.lm_scoring import score_documents
from railcast.llm.mixing import MixConfig, plan_mix
from railcast.llm.packing import PackingConfig, pack_documents
from railcast.llm.pieces import PieceModel, encode_documents
from railcast.llm.pigeonhole import JaccardSimilarity
from railcast.llm.pii import find_pii
from railcast.llm.sharding import shuffle_into_shards, write_shards
from railcast.llm.substring_dedup import remove_repeated_substrings
from railcast.llm.tables import read_corpus_table
from railcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from railcast.sources.workspace import job_folder

MIX_RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
COUNTED_KINDS = ("email", "ip", "card", "phone")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix of the sources and return the number of words sampled from each document."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_RECIPE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster embeddings by cosine similarity within each label and flag the first of each cluster as kept."""
    clusters = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )
    return clusters.selectExpr("*", "vec_id = component_id AS kept")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept when deduplicating on whitespace-normalised text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings seen in earlier documents and return removal counts and a hash of the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 40,
) -> DataFrame:
    """Shuffle the documents, write them as shards of equal row count, and return a manifest of the written rows."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    )
    written = write_shards(
        sharded, f"{job_folder(spark, 'shuffled_shards', output_dir)}/shards"
    )
    return written.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words, percent),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a language model on six of seven folds and score the likelihood of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, _in_fold(2, 7), PieceModel.load(model_path))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def tokenise_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode ``docs`` as EOS-terminated token ``ids``, with a token count and hashes of the ids and decoded text."""
    encoded = encode_documents(docs, PieceModel.load(model_path), and_back=True)
    summary_cols = {
        "n_tokens": F.expr("bigint(size(ids))"),
        "ids_sha256": F.expr("sha2(array_join(CAST(ids AS array<string>), ' '), 256)"),
        "decoded_sha256": F.expr("sha2(decoded, 256)"),
    }
    return encoded.withColumns(summary_cols).drop("decoded")


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece and return hashes of the ids and the decoded text."""
    return tokenise_documents(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        model_path,
    ).drop("ids")


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on four of five folds of ``labels``, holding out the other for evaluation."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~_in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scores.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def ranked_search(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Retrieve the top ``k`` documents for each benchmark item to detect benchmark contamination in the corpus."""
    queries = read_corpus_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    index = LexicalIndex.of(read_corpus_table(spark, data_dir, "documents")).with_pairs(
        queries
    )
    return index.search(queries, k).withColumnRenamed("query_id", "item_id")


def repaired_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair malformed conversations, write the result, and report the errors and edits per conversation."""
    repairs = repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    repairs.turns().write.parquet(
        f"{job_folder(spark, 'repaired_conversations', output_dir)}/conversations"
    )
    return repairs.report()


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all tokens into sequences that each match the source mix, and return one row per packed segment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(
        docs, BytePairEncoder(tokenizer_path), PackingConfig(sequence_length)
    )
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
