"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--progress FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.mixing import replicate_docs
from tallybrook.llm.near_duplicates import drop_near_duplicates
from tallybrook.llm.packing import pack_sequences
from tallybrook.llm.queries import plan_standard_mix, toxicity_model
from tallybrook.llm.repeats import remove_repeats
from tallybrook.llm.tokens import read_tokenizer
from tallybrook.llm.toxicity import drop_toxic
from tallybrook.session import build_session, new_scratch_path, materialize_to
from tallybrook.sources.storage import StoragePath


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group and all texts without words."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, drop documents that become empty, and recompute ``n_chars``."""
    n_chars = F.coalesce(F.char_length("text").cast("long"), "n_chars")
    return remove_repeats(docs).withColumn("n_chars", n_chars)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each row appears at most twice and keeps its id."""
    return replicate_docs(docs, plan_standard_mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including replicated ones, and pack them into padding-free sequences."""
    return pack_sequences(docs, read_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet.

    The output path of each completed stage is checkpointed in ``progress``. A rerun with the same
    directory resumes after the last completed stage, so the corpus must not change between runs.
    """
    checkpoint_dir = _corpus_checkpoint_path(
        sf_dir, StoragePath(spark, progress or new_scratch_path(spark, "progress"))
    )
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if (checkpoint_dir / name).exists():
            docs = spark.read.parquet((checkpoint_dir / name).read_text())
        else:
            output_path = new_scratch_path(spark, name)
            docs = materialize_to(stage(spark, docs, sf_dir), output_path)
            checkpoint_dir.add_text(name, output_path)
    return docs


def _corpus_checkpoint_path(corpus: str, checkpoint_dir: StoragePath) -> StoragePath:
    """Bind a checkpoint directory to one corpus so runs on other corpora cannot reuse it."""
    if not (checkpoint_dir / "corpus").exists():
        checkpoint_dir.add_text("corpus", str(corpus))
    if (saved_corpus := (checkpoint_dir / "corpus").read_text()) != str(corpus):
        raise ValueError(
            f"{checkpoint_dir} holds the progress of {saved_corpus}, not of {corpus}"
        )
    return checkpoint_dir


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets a subfolder per sequence length"
    )
    parser.add_argument(
        "--progress", help="a folder from which a failed run can be resumed"
    )
    args = parser.parse_args()
    sequences = run(build_session("corpus pipeline"), args.corpus, args.progress)
    sequences.write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
