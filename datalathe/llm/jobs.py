"""Jobs that run the corpus operators on the full tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    floor,
    format_string,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha1,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)

from datalathe.functions.columns import constant_array
from datalathe.llm.decontamination import detect_contamination
from datalathe.llm.exact_dedup import find_exact_duplicates
from datalathe.llm.extraction import extract_main_text
from datalathe.llm.language import fit_language_model, identify_languages
from datalathe.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from datalathe.llm.near_dedup import find_near_duplicates
from datalathe.llm.periodic_runs import (
    RUN_FIELDS,
    WORD_DELIMITER_PATTERN,
    find_periodic_runs,
)
from datalathe.llm.quality import fit_quality_model, grade_quality
from datalathe.llm.saving import load_model, save_model
from datalathe.llm.tables import in_fold, read_corpus_table
from datalathe.llm.toxicity import fit_toxicity_model, label_toxic_spans, score_toxicity
from datalathe.llm.url_rules import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from datalathe.llm.warc import read_warc, resolve_revisits, write_warc
from datalathe.llm.whitening import (
    EmbeddingWhitening,
    fit_whitening,
    identity_error,
    whiten,
)
from datalathe.runtime import new_scratch_path, spread

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
POOR, OFFENSIVE, GOOD = range(3)
QUANTIZATION_STEPS, WHITENED_COMPONENTS = 64, 32


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _with_holdout(result: DataFrame, is_holdout: Column) -> DataFrame:
    return result.select("doc_id", is_holdout.alias("held_out"), *result.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold("doc_id", 5, 0)
    return _with_holdout(
        identify_languages(docs, fit_language_model(docs.filter(~is_holdout))),
        is_holdout,
    )


def revision_token_counts(
    docs: DataFrame, edits: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count before and after its edits, and the number of re-encoded characters."""
    # Import lazily because only this job needs the optional tokenizer packages.
    from datalathe.llm.token_counts import Vocabulary, build_revised_trees

    return build_revised_trees(docs, edits, Vocabulary.load(vocabulary_path)).select(
        "doc_id",
        (col("n_tokens") - col("token_change")).alias("n_tokens"),
        col("n_tokens").alias("edited_tokens"),
        length("text").cast("long").alias("edited_chars"),
        "encoded_chars",
    )


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL using the site rules, falling back to rules mined from labelled ``(url, blocked)`` rows."""
    return classify_urls(pages, mine_block_rules(labelled_urls), SITE_RULES)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's payload size and SHA-1."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"))
    records = read_warc(
        spark, write_warc(pages, output_dir or new_scratch_path(spark, "archives"))
    )
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    stats_df = records.withColumns(
        {"page_id": col("page_id").cast("long"), **payload_stats}
    ).drop("payload", "url")
    return resolve_revisits(stats_df, ["page_id", *payload_stats]).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_stats),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate the toxic spans. A quarter of the labels is held out."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold("doc_id", 4, 2)
    model = fit_toxicity_model(
        label_toxic_spans(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
        )
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model).select(
        "doc_id", "score", predicted, "toxic_tokens", "spans"
    )
    return _with_holdout(scored_df, is_holdout)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one to keep: the document with identical text and the largest id."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document and select those likely to be better than poor. A fifth of the labels is held out.

    The two label columns are combined into one ordinal scale: poor, well written but offensive, and good.
    """
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold("doc_id", 5, 1)
    well_written_grade = when(col("toxic") == 1, OFFENSIVE).when(
        col("toxic") == 0, GOOD
    )
    grade = when(col("quality") == 0, POOR).when(
        col("quality") == 1, well_written_grade
    )
    ratings = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", grade.alias("grade"))
    )
    return _with_holdout(
        grade_quality(docs, fit_quality_model(docs, ratings), min_grade=POOR + 1),
        is_holdout,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix, with source weights cycling through 5, 2 and 1 and at most 3 epochs per source."""
    weights = assign_cyclic_weights(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return plan_mix(_read_documents(spark, data_dir), weights, word_count("text"))


def whitening_report(
    vectors: DataFrame, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Whiten integer ``(vec_id, vector)`` rows and return one row per vector and component, with validation metrics."""
    model = fit_whitening(vectors, components)
    whitened_df = whiten(vectors, model)
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(constant_array(model.explained, "double"), "place").alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = WHITENED_COMPONENTS,
    steps: float = QUANTIZATION_STEPS,
    model_dir: str | None = None,
) -> DataFrame:
    """Quantise all embeddings to ``steps`` levels per unit and return their leading whitened components.

    The fitted model is saved to ``model_dir`` if one is given.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = EmbeddingWhitening.fit(embeddings, components, steps)
    if model_dir:
        save_model(spark, model, model_dir)
    return model.transform(embeddings)


def whiten_by_saved_fit(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Whiten new embeddings with a model saved by an earlier job, so they are comparable with that job's output."""
    model = load_model(spark, EmbeddingWhitening, model_dir)
    return model.transform(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(spread(read_corpus_table(spark, data_dir, "pages")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    keyed_runs = transform("runs", lambda run: struct(-run["length"], run.alias("run")))
    longest_run = array_min(keyed_runs)["run"]
    formatted_runs = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    return find_periodic_runs(docs).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in RUN_FIELDS),
        floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        sha2(trim(regexp_replace("collapsed", WORD_DELIMITER_PATTERN, " ")), 256).alias(
            "collapsed_sha256"
        ),
    )


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of text that repeat four or more times in a row, and collapse each run to a single period."""
    return find_periodic_runs(_read_documents(spark, data_dir))
