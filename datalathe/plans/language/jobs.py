"""Build vocabularies and n-gram language models from a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, split

from datalathe.functions.text import tokenize
from datalathe.models import ngram
from datalathe.operators import probability, sequences
from datalathe.runtime import checkpoint, new_scratch_path, spread
from datalathe.sources.readers import read_file, read_table
from datalathe.sources.writers import publish

SEED_WORDS = 2


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "corpus_lines"))


def _build_vocabulary(lines: DataFrame) -> DataFrame:
    return sequences.build_vocabulary(lines, "text", "line_no")


def corpus_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus vocabulary with word counts and 1-based ids assigned by descending frequency."""
    return publish(
        _build_vocabulary(_read_lines(spark, data_dir)),
        output_dir or new_scratch_path(spark, "vocabulary"),
    )


def question_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode questions with the corpus vocabulary, dropping out-of-vocabulary words, and decode them back to text."""
    vocabulary = _build_vocabulary(_read_lines(spark, data_dir))
    questions = read_table(spark, data_dir, "qa_passages")
    encoded = checkpoint(
        sequences.encode_lines(questions, "qa_id", "question", vocabulary)
    )
    return encoded.join(
        sequences.decode_lines(encoded, "qa_id", "word_ids", vocabulary), "qa_id"
    )


def next_word_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples for a sequence model, pairing each left-padded line prefix with its next word."""
    lines = _read_lines(spark, data_dir)
    encoded = sequences.encode_lines(
        lines, "line_no", "text", _build_vocabulary(lines)
    ).drop("n_unknown")
    return sequences.next_word_examples(spread(checkpoint(encoded)), "word_ids")


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-word probability distribution for every context of up to two words."""
    return ngram.fit_next_word(
        ngram.count_ngrams(_read_lines(spark, data_dir), "text", "line_no")
    ).transitions


def next_word_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training accuracy and log loss for context lengths of zero, one and two words."""
    counts = ngram.count_ngrams(_read_lines(spark, data_dir), "text", "line_no")
    return ngram.training_scores(counts, ngram.fit_next_word(counts))


def extend_seeds(
    spark: SparkSession, model_dir: str, seeds_path: str, next_words: int = 10
) -> DataFrame:
    """Generate text with a saved next-word model, seeded by a table's ``text`` column or a ``.txt`` file's lines."""
    seeds = read_file(spark, seeds_path, "text string").toDF("seed_text")
    return ngram.generate_text(
        seeds, "seed_text", ngram.NextWordModel.load(spark, model_dir), next_words
    )


def next_word_generation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    next_words: int = 10,
) -> DataFrame:
    """Fit and save a next-word model, then greedily generate text from each distinct two-word line prefix."""
    lines = _read_lines(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark, "next-word-model")
    ngram.fit_next_word(ngram.count_ngrams(lines, "text", "line_no")).save(model_path)
    prefixes = lines.select(
        array_join(F.slice(tokenize("text"), 1, SEED_WORDS), " ").alias("seed_text")
    ).distinct()
    seeds = prefixes.filter(size(split("seed_text", " ")) == SEED_WORDS)
    return ngram.generate_text(
        seeds, "seed_text", ngram.NextWordModel.load(spark, model_path), next_words
    )


def token_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token in the labelled documents, compute the probability that a document containing it is toxic."""
    labels = read_table(spark, data_dir, "labels").filter(col("toxic").isin(0, 1))
    labelled_docs = spread(read_table(spark, data_dir, "documents")).join(
        labels, "doc_id"
    )
    return probability.token_posteriors(
        labelled_docs, tokenize("text"), col("toxic") == 1
    )
