"""Jobs that run the corpus operators on the stored ``documents`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.llm.boilerplate import remove_boilerplate
from wildgrid.llm.corpus import literal_table, read_documents, read_pages
from wildgrid.llm.digest_index import deduplicate
from wildgrid.llm.extraction import extract_main_text
from wildgrid.llm.language import identify_language, learn_profiles
from wildgrid.llm.license_texts import FAMILY_NAMES, TEMPLATES
from wildgrid.llm.licenses import scan_licenses
from wildgrid.llm.mixing import MixPlan, plan_mix
from wildgrid.llm.pieces import Vocabulary, load_vocabulary, tokenize
from wildgrid.llm.simhash import near_duplicate_groups
from wildgrid.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from wildgrid.sources.scratch import new_scratch_path

__all__ = [
    "exact_dedup",
    "html_extraction",
    "language_id",
    "license_scan",
    "line_dedup",
    "sentencepiece_tokens",
    "simhash_dedup",
    "source_mix",
    "url_filter",
]

FOLDS = 5
MODEL_FILE = "piece_bpe_32k.model"

# Site sections to allow or block. These take precedence over the keyword rules.
SITE_PRIORITY = 1
SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Hostname keywords for gambling, adult, pharmacy and ad sites, and paths with no prose content.
BLOCKED_HOST_WORDS = (
    "ads adserver adult bets betting casino pills poker porn spam xxx".split()
)
BLOCKED_PATHS = (
    "/cart /checkout /login /logout /signup /wp-admin /*.apk /*.exe /*.zip".split()
)
URL_RULES = (
    *((pattern, verdict, SITE_PRIORITY) for pattern, verdict in SITE_RULES.items()),
    *((f"*^{word}^*", BLOCK, 0) for word in BLOCKED_HOST_WORDS),
    *((f"*{path}^", BLOCK, 0) for path in BLOCKED_PATHS),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(0))
    predictions = identify_language(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    The base columns count only exact matches of the four license family names. ``labels`` and
    ``score`` (the highest similarity, or 0 if nothing matches) cover all ``spans``.
    """

    def concat_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    def is_exact_family_match(span: Column) -> Column:
        family_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
        return span["template"].isin(family_ids) & (span["similarity"] == 1)

    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn("base", F.filter("spans", is_exact_family_match)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
        "spans",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    cleaned = remove_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "text", "source")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return cleaned.select("doc_id", "text", n_chars, "removed_lines")


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with round-robin weights 5, 2 and 1, a 150% word budget and up to two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``plan_default_mix`` samples from each document."""
    return plan_default_mix(read_documents(spark, data_dir)).report()


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    articles = extract_main_text(read_pages(spark, data_dir))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as piece ids and decode them back to text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return tokenize(docs, load_default_vocabulary(tokenizer_dir)).drop("text")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, then by ``keyword_rule``, defaulting to allow."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    is_site_rule = F.col("priority") == SITE_PRIORITY
    return apply_url_rules(pages, literal_table(spark, URL_RULES, RULE_SCHEMA)).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("keyword_rule"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Identify the canonical row for each document's text, ignoring whitespace differences.

    With ``index_dir``, also deduplicate against earlier runs; otherwise the index starts empty.
    """
    dedup_results = deduplicate(
        read_documents(spark, data_dir), index_dir or new_scratch_path(spark)
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )
