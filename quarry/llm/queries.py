"""The text operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents
from quarry.llm.exact_dedup import exact_groups
from quarry.llm.jaccard_join import jaccard_components
from quarry.llm.language_id import identify_languages
from quarry.llm.minhash import near_duplicate_groups
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_documents
from quarry.llm.secret_scan import scan_documents
from quarry.llm.set_links import Join
from quarry.llm.tables import new_folder
from quarry.llm.token_store import read_token_store, write_token_store
from quarry.llm.url_filter import Rule, judge_urls
from quarry.sources import load_table

URL_RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def tokenizer_definition(name: str) -> str:
    """The JSON text of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked when their sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_components(load_table(spark, folder, "documents"), Join(words=3, top=90, bottom=100))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by four fifths of their four-word shingles, with the one of each group that stays."""
    groups = near_duplicate_groups(load_table(spark, folder, "documents"), Join(words=4, top=80, bottom=100))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by their text without white space, with the row of each group that stays."""
    return exact_groups(load_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked, by rule or by the url models."""
    return judge_urls(load_table(spark, folder, "pages"), URL_RULES)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those in plain text, and the places of all."""
    plain = F.filter("spans", lambda s: s["depth"] == 0)
    kinds = {f"n_{kind}": F.size(F.filter(plain, lambda s: s["kind"] == F.lit(kind))).cast("bigint") for kind in ("assign", "access", "hex")}
    return scan_documents(load_table(spark, folder, "documents")).select(
        "doc_id", *(n.alias(name) for name, n in kinds.items()), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back: where each one starts, its length and checksum."""
    docs = load_table(spark, folder, "documents")
    store = new_folder(docs, "token_store")
    write_token_store(docs, tokenizer_definition("word_bpe_49k.json"), 1, store)
    return read_token_store(spark, store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: the place and checksum of every piece."""
    pieces = pack_documents(load_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"), 2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again: token counts and digests of the ids and of the text."""
    coded = encode_documents(load_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"), round_trip=True)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the quality rules, with the counts they rest on."""
    return judge_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, markup and address."""
    return identify_languages(load_table(spark, folder, "pages"), load_table(spark, folder, "documents"))
