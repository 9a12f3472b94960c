"""Build a mixed, tokenized training corpus from raw documents in five checkpointed stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Input columns outside the document schema are always dropped, and empty input gives empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.llm.boilerplate import remove_boilerplate
from wildgrid.llm.corpus import WHITE_SPACE, read_documents
from wildgrid.llm.language import (
    filter_recognised_languages,
    learn_profiles,
    learn_thresholds,
)
from wildgrid.llm.pieces import tokenize
from wildgrid.llm.queries import plan_default_mix, load_default_vocabulary
from wildgrid.llm.simhash import drop_near_duplicates
from wildgrid.plans.origins import digest
from wildgrid.sources import files
from wildgrid.sources.scratch import new_scratch_path
from wildgrid.sources.tables import read_folder, read_manifest, write_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, and fill null ``lang`` with the prediction.

    Null texts and texts without letters are dropped. If there are no ``lang`` labels to train on,
    all other documents are kept and labelled ``und``. Duplicate rows get the same result.
    """
    profiles = learn_profiles(docs)
    thresholds = learn_thresholds(docs)
    valid_df = filter_recognised_languages(
        docs.select(*COLUMNS), profiles, thresholds=thresholds
    )
    return valid_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines found in ten or more sources, and recompute ``n_chars``.

    Articles reprinted in full by that many sources are left intact; the next stage deduplicates
    them. Documents left with null or blank text are dropped. Duplicate rows are preserved.
    """
    cleaned_df = remove_boilerplate(docs.select(*COLUMNS), spare_reprints=True)
    non_blank_df = cleaned_df.filter(F.col("text").rlike(f"[^{WHITE_SPACE}]"))
    return non_blank_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked if their SimHashes (3-word shingles) are within Hamming distance 2.
    Duplicate rows share a cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and order documents by the default source mix, using each zero, one or two times.

    Both copies of an upsampled document keep their ``doc_id``. Null and blank texts are dropped,
    and a null source is treated as a source of its own.
    """
    return plan_default_mix(docs.select(*COLUMNS)).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode to the exact original.

    Null and empty texts produce no ids.
    """
    return tokenize(docs.select(*COLUMNS), load_default_vocabulary()).drop(
        "text", "decoded"
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece_tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, storing each in the shared folder.

    With ``work_dir`` the stages are kept there, and a run that was stopped goes on after the last
    finished one. A stage that is damaged, or whose input has changed, is written to a new folder.
    """
    input_path = f"{sf_dir}/documents.parquet"
    output_dir = work_dir or new_scratch_path(spark)
    docs = read_documents(spark, sf_dir)
    origin = digest(
        [
            files.qualify_path(spark, input_path),
            files.get_file_fingerprints(spark, input_path),
        ]
    )
    for name, stage in STAGES:
        path = _find_completed_output(spark, f"{output_dir}/{name}-*", origin)
        if path is None:
            path = f"{output_dir}/{name}-{uuid.uuid4().hex}"
            write_folder(stage(spark, docs, sf_dir), path, made_from=origin)
        docs = read_folder(spark, path)
        origin = read_manifest(spark, path)["origin"]
    return docs


def _find_completed_output(
    spark: SparkSession, pattern: str, origin: str
) -> str | None:
    """Return a complete output directory matching ``pattern`` and built from ``origin``, if any."""
    for path in files.glob_paths(spark, pattern):
        if (read_manifest(spark, path) or {}).get("made_from") == origin:
            return path
    return None
