"""Jobs that apply the operators to stored tables: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import find_benchmark_text
from ledgerlens.llm.embedding_dedup import near_vectors
from ledgerlens.llm.language_id import identify_language, learn_profiles
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.manifest import build_manifest, digest, fold
from ledgerlens.llm.near_dedup import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.passage_dedup import remove_repeated_passages
from ledgerlens.llm.personal_data import find_personal_data, fit_proposals, span_list
from ledgerlens.llm.resampling import resample_to_target
from ledgerlens.llm.source_mixing import mix_sources
from ledgerlens.llm.topics import find_topics, fit_topics
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.url_filter import judge_urls
from ledgerlens.sources.tables import read_table

#: Hosts and paths that crawled pages may or may not come from.
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def _remainder(by: int):
    """A document's share of `by` equal ones, to keep some out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of each document repeat an earlier passage of 20 words or more, and what is left?"""
    cut = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select(
        F.col("document").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "removed"
    )


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of evaluation items, and of which?"""
    found = find_benchmark_text(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of each class stays?"""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which language is each document, judged by profiles of three quarters of the labelled ones?"""
    docs = read_table(spark, base_dir, "documents")
    held_out = _remainder(4) == 2
    found = identify_language(docs, learn_profiles(docs.where(~held_out)), keep=["doc_id"])
    return found.select("document.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the rule for their host and path?"""
    judged = judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), spark.sql(URL_RULES))
    return judged.select("document.page_id", "host", "path", "rule", "verdict")


def find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licenses does each document name or carry, and where?"""
    found = scan_licenses(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    base = F.filter("spans", lambda x: x.exact)

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x.label))), ",")

    return found.select(
        "document.doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.start).alias("first_word"),
        F.array_max(base.start).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        "score",
        "spans",
    )


def score_documents_for_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely is each document toxic, judged by four fifths of the labelled ones?"""
    docs, held_out = read_table(spark, base_dir, "documents"), _remainder(5) == 0
    model = fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    found = score_toxicity(docs, model, keep=["doc_id"]).select("document.doc_id", "score", "evidence")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which embeddings are near copies of one another?"""
    return near_vectors(read_table(spark, base_dir, "embeddings"))


def find_personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each document hold addresses, numbers and keys of persons?"""
    docs = read_table(spark, base_dir, "documents")
    found = find_personal_data(docs, fit_proposals(docs), keep=["doc_id"]).drop("masked_text")
    checked = F.filter("spans", lambda x: x.checked)

    def number(kind: str):
        return F.size(F.filter(checked, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "document.doc_id",
        *map(number, ("email", "ip", "card", "phone")),
        F.sha2(span_list(checked).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents make a corpus with half of the tokens and more even sources, languages and topics?"""
    mixed = mix(read_table(spark, base_dir, "documents"), keep=["doc_id", "source", "lang"])
    return mixed.select("document.doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def mix(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """`mix_sources` by source, language and topic of a table like `documents`; `keep` names the columns in `document`."""
    found = find_topics(docs, fit_topics(docs), keep=keep)
    kinds = {"source": F.col("document.source"), "lang": F.col("document.lang"), "topic": F.col("topic")}
    mixed = mix_sources(found, kinds, F.col("n_words"), within={"topic": "lang"}, id="document.doc_id")
    return mixed.withColumn("document", F.col("document.document"))


def prove_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Is every document the one that the manifest lists?

    Half of the documents are presented without their line breaks, as a careless
    copy would hand them on; only those that had none still follow from the root.
    """
    docs = read_table(spark, base_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    presented = F.when(_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest(*fields, F.col("text")).alias("leaf"), digest(*fields, presented).alias("presented"))
    found = build_manifest(leaves, "source", "leaf", ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.left, step.right)), "")
    return found.select(
        "document.doc_id",
        "document.leaf",
        "subroot",
        "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        fold(F.col("document.presented"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def resample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tenth of the documents reads most like the evaluation items?"""
    drawn = resample_to_target(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")


def pack_into_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where does each piece of a document stand in sequences of 1,024 tokens?

    `tokenizers` is the folder of vocabularies, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(read_table(spark, base_dir, "documents"), vocabulary, keep=["doc_id"])
    return packed.select(
        "document.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
