"""An n-gram next-word model with contexts of up to two words and backoff to shorter contexts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    lit,
    log,
    ltrim,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
)

from datalathe.functions.numeric import safe_divide
from datalathe.functions.text import tokenize
from datalathe.operators.joins import LookupTable, join_lookup
from datalathe.operators.sequences import assign_word_ids, token_position
from datalathe.runtime import checkpoint, create_local_df
from datalathe.sources.commits import commit, get_latest_output_path

MAX_CONTEXT = 2


def count_ngrams(
    lines: DataFrame,
    text_column: str,
    line_no_column: str,
    max_context: int = MAX_CONTEXT,
) -> DataFrame:
    """Count occurrences of each ``word`` and its context ``before``: up to ``max_context`` preceding words in the line."""
    tokenized = lines.select(line_no_column, tokenize(text_column).alias("tokens"))
    words = tokenized.select(
        line_no_column, "tokens", posexplode_outer("tokens").alias("offset", "word")
    )
    context_length = least("offset", lit(max_context))
    context = array_join(
        F.slice("tokens", col("offset") - context_length + 1, context_length), " "
    )
    grouped = words.dropna(subset=["word"]).groupBy(context.alias("before"), "word")
    first_seen = F.min(token_position(line_no_column, "offset")).alias("first_seen")
    return checkpoint(grouped.agg(count("*").alias("n"), first_seen))


def _last_words(text_column: str, n_words: int) -> Column:
    return substring_index(text_column, " ", -n_words)


def _backoff_contexts(max_context: int) -> Column:
    """Return the contexts of length 0 to ``max_context``, repeating the longest available if there are too few words."""
    return array(
        *(_last_words("before", n_words) for n_words in range(max_context + 1))
    )


@dataclass(frozen=True)
class NextWordModel:
    """A ``vocabulary`` and a ``transitions`` table with the count and probability of each next word per context."""

    vocabulary: DataFrame
    transitions: DataFrame

    def save(self, path: str) -> None:
        """Commit both tables as a single version under ``path``."""

        def write_tables(version_dir: str) -> None:
            self.vocabulary.write.parquet(f"{version_dir}/vocabulary")
            self.transitions.write.parquet(f"{version_dir}/transitions")

        commit(self.vocabulary.sparkSession, path, write_tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextWordModel:
        """Load the latest model version saved under ``path``."""
        version_dir = get_latest_output_path(spark, path)
        return cls(
            spark.read.parquet(f"{version_dir}/vocabulary"),
            spark.read.parquet(f"{version_dir}/transitions"),
        )


def fit_next_word(ngrams: DataFrame, max_context: int = MAX_CONTEXT) -> NextWordModel:
    """Fit the model by rolling up ``count_ngrams`` output to all shorter contexts.

    ``is_best`` flags the most likely next word for each context, breaking ties by the lowest word id.
    """
    word_counts = ngrams.groupBy("word").agg(
        F.sum("n").alias("n"), F.min("first_seen").alias("first_seen")
    )
    vocabulary = assign_word_ids(word_counts)
    exploded = ngrams.withColumn(
        "context", explode(array_distinct(_backoff_contexts(max_context)))
    )
    counts = exploded.groupBy("context", "word").agg(F.sum("n").alias("n"))
    counts = checkpoint(join_lookup(counts, vocabulary.drop("n"), ["word"]))
    best_word_id = F.min(struct(-col("n"), "word_id"))["word_id"]
    context_stats = counts.groupBy("context").agg(
        F.sum("n").alias("total"), best_word_id.alias("best_id")
    )
    transitions = join_lookup(counts, context_stats, ["context"]).select(
        "context",
        size(array_remove(split("context", " "), "")).alias("context_words"),
        col("word").alias("next_word"),
        "n",
        (col("n") / col("total")).alias("probability"),
        (col("word_id") == col("best_id")).alias("is_best"),
    )
    return NextWordModel(vocabulary, transitions)


def training_scores(
    ngrams: DataFrame, model: NextWordModel, max_context: int = MAX_CONTEXT
) -> DataFrame:
    """Compute training accuracy and log loss for context lengths 0 to ``max_context``, skipping each line's first word."""
    exploded = ngrams.filter(col("before") != "").select(
        posexplode(_backoff_contexts(max_context)).alias("max_context", "context"),
        col("word").alias("next_word"),
        "n",
    )
    examples = exploded.groupBy("max_context", "context", "next_word").agg(
        F.sum("n").alias("copies")
    )
    weight = col("copies")
    grouped = examples.join(model.transitions, ["context", "next_word"]).groupBy(
        "max_context"
    )
    scores = grouped.agg(
        F.sum(weight).alias("n_examples"),
        safe_divide(F.sum(weight * col("is_best").cast("int")), F.sum(weight)).alias(
            "accuracy"
        ),
        safe_divide(F.sum(weight * -log("probability")), F.sum(weight)).alias(
            "log_loss"
        ),
    )
    lengths_df = create_local_df(
        ngrams.sparkSession, [(n,) for n in range(max_context + 1)], "max_context int"
    )
    return lengths_df.join(broadcast(scores), "max_context", "left").fillna(
        0, ["n_examples"]
    )


def _match_longest_context(
    df: DataFrame, known_contexts: LookupTable, max_context: int
) -> DataFrame:
    """Replace ``tail`` with ``state``, its longest word suffix that is a known context."""
    df = df.withColumn("state", lit(""))
    for n_words in range(1, max_context + 1):
        df = known_contexts.attach(
            df.withColumn("context", _last_words("tail", n_words)), rescan=True
        )
        df = df.withColumn("state", coalesce("known", "state")).drop("context", "known")
    return df.drop("tail")


def _extend_walks(walks: DataFrame, jump_table: LookupTable) -> DataFrame:
    """Extend each ``(start, words, state)`` walk with the walk in ``jump_table`` that starts at its end state."""
    joined = jump_table.attach(
        walks.select("start", "words", "state").toDF("origin", "so_far", "start"),
        rescan=True,
    )
    return joined.select("origin", concat("so_far", "words"), "state").toDF(
        "start", "words", "state"
    )


def generate_text(
    seeds: DataFrame,
    text_column: str,
    model: NextWordModel,
    next_words: int = 10,
    max_context: int = MAX_CONTEXT,
) -> DataFrame:
    """Add ``generated``: each seed extended by greedy decoding, using the longest known context at each step.

    Each context also determines the next, so backoff is resolved once into a single-step transition table. Each
    self-join doubles the length of its walks (binary lifting), and the distinct seed suffixes take one jump per
    set bit of ``next_words``. The seeds themselves are joined only once.
    """
    top_words = checkpoint(
        model.transitions.filter("is_best").select("context", "next_word")
    )
    known_contexts = LookupTable(
        top_words.select("context", col("context").alias("known")), ["context"]
    )
    word = concat(lit(" "), "next_word")
    steps = top_words.select("context", word, ltrim(concat("context", word))).toDF(
        "start", "words", "tail"
    )
    steps = _match_longest_context(steps, known_contexts, max_context)

    keyed = seeds.withColumn(
        "_ending",
        substring_index(array_join(tokenize(text_column), " "), " ", -max_context),
    )
    keyed = keyed.fillna({"_ending": ""})
    suffixes = (
        keyed.select("_ending", lit(""), "_ending")
        .toDF("start", "words", "tail")
        .distinct()
    )
    walks = _match_longest_context(checkpoint(suffixes), known_contexts, max_context)
    for bit in range(next_words.bit_length()):
        jump_table = LookupTable(steps, ["start"])
        if next_words >> bit & 1:
            walks = _extend_walks(checkpoint(walks), jump_table)
        steps = (
            _extend_walks(jump_table.table, jump_table)
            if next_words >> bit > 1
            else None
        )
    extended = join_lookup(
        keyed, walks.select("start", "words").toDF("_ending", "_words"), ["_ending"]
    )
    return extended.select(
        *seeds.columns, concat_ws("", text_column, "_words").alias("generated")
    )
