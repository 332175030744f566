import random

from pyspark.sql.functions import col, count_distinct

from datalathe.llm import decontamination
from datalathe.llm.benchmark_index import index_benchmark
from datalathe.llm.decontamination import drop_contaminated, detect_contamination
from datalathe.llm.templates import build_template, extract_tokens
from tests.helpers import rows, values
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS, generate_text

ITEMS_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {1} to the market and {2} walks {3} to the same place. "
    "When {4} arrives there first, how much farther than {5} has {6} walked in all?"
)
QUESTION = QUESTION_TEMPLATE.format("Ann", "3 km", "Bob", "5 km", "Ann", "Ann", "Bob")


def test_numbers_names_and_units_become_typed_slots(frame):
    df = frame(
        "text string",
        ["Mary Ann pays $1,200.50 for twelve kg, a meter of cloth and 5% TAX."],
    )
    (template,) = values(df, build_template(extract_tokens(col("text"))))
    assert (
        " ".join(template)
        == "<name> pays <number> for <number> <unit> a meter of cloth and <number> tax"
    )


def test_flags_only_variants_with_consistent_substitutions(frame, any_size):
    variant = QUESTION_TEMPLATE.format(
        "Mary Jo", "twelve miles", "Émile", "7.5 miles", "Mary Jo", "Mary Jo", "Émile"
    )
    passages = {
        1: QUESTION,
        2: variant,
        3: QUESTION.upper().replace(" ", "\n"),
        4: f"{variant} {QUESTION_TEMPLATE.format('Bob', '1 m', 'Ann', '2 m', 'Bob', 'Bob', 'Ann')}",
        5: QUESTION.replace("same place", "very same place"),
        6: QUESTION_TEMPLATE.format("Cat", "3 km", "Dan", "5 km", "Eve", "Fay", "Gus"),
        7: QUESTION_TEMPLATE.format("Cat", "3 km", "Cat", "5 kg", "Cat", "Cat", "Cat"),
        8: "Ann walks 3 km to the market and then goes home.",
        9: "",
    }
    docs = frame(
        DOCS_SCHEMA,
        [
            (n, f"{generate_text(n, 30)}. {passage} {generate_text(-n, 30)}")
            for n, passage in passages.items()
        ],
    )
    benchmark = frame(ITEMS_SCHEMA, [(7, QUESTION), (8, generate_text(50, 30))])
    results = {
        row.doc_id: row for row in detect_contamination(docs, benchmark).collect()
    }
    assert [n for n in passages if results[n].contaminated] == [1, 2, 3, 4, 5]
    assert [tuple(results[n])[2:] for n in (1, 2, 3)] == [
        (7, 1.0, 31, 0),
        (7, 1.0, 30, 9),
        (7, 1.0, 31, 0),
    ]
    assert results[8].matched_tokens == 8 and tuple(results[9]) == (
        9,
        False,
        None,
        0.0,
        0,
        0,
    )


def test_detects_slot_heavy_questions_verbatim_and_with_substituted_values(
    frame, any_size
):
    # Synthetic questions.
    race_question = (
        "Ann runs 3 km in 20 minutes. Bob runs 5 km in 30 minutes. Who is faster?"
    )
    median_question = "Find the median: 12, 15, 18, 22, 27, 31, 35, 40, 44, 52, 58, 63."
    debt_template = "{} owes {} $5, {} owes {} $7, {} pays {} $2, {} pays {} $1."
    series, other_series = (
        ", ".join(map(str, range(start, start + 12))) for start in (100, 200)
    )
    items = [
        race_question,
        median_question,
        debt_template.format(*["Ann", "Bob"] * 4),
        series,
        f"{series} are sorted by which simple rule?",
    ]
    passages = [
        (race_question, 0),
        (race_question.upper(), 0),
        (
            "Mary Jo runs 4 miles in 25 minutes. Dan runs 6 miles in 50 minutes. Who is faster?",
            0,
        ),
        (median_question, 1),
        (f"Find the median: {other_series}.", 1),
        (debt_template.format(*["Cat", "Dan"] * 4), 2),
        (series, 3),
        (f"{other_series} are sorted by which simple rule?", 4),
        (debt_template.format(*"Cat Dan Eve Fay Gus Hal Ida Jon".split()), None),
        (f"{other_series}, {other_series} are sold", None),
        (f"Find the total: {other_series}.", None),
        (f"a running median: {other_series}.", None),
    ]
    docs = frame(
        DOCS_SCHEMA,
        [
            (n, f"{generate_text(n, n)}. {text} {generate_text(-n, n)}")
            for n, (text, _) in enumerate(passages)
        ],
    )
    benchmark = frame(ITEMS_SCHEMA, list(enumerate(items)))
    leaks = rows(
        detect_contamination(docs, benchmark)
        .filter("contaminated")
        .drop("contaminated")
    )
    assert [row[:3] for row in leaks] == [
        (n, item_id, 1.0)
        for n, (_, item_id) in enumerate(passages)
        if item_id is not None
    ]
    assert [row[0] for row in leaks if row[-1] == 0] == [0, 1, 3, 6]
    assert rows(drop_contaminated(docs, benchmark).select("doc_id")) == [
        (8,),
        (9,),
        (10,),
        (11,),
    ]


def test_questions_shorter_than_window_require_full_match(frame):
    # Synthetic questions.
    items = [
        "When did Martin Luther King visit New York City?",
        "Define entropy.",
        "How many legs do 3 spiders have?",
    ]
    passages = [
        (items[0], 0),
        (f"{generate_text(1, 20)} Pub Quiz {items[0]} {generate_text(2, 20)}", 0),
        (items[1], 1),
        (f"{generate_text(3, 20)} {items[1].upper()}", 1),
        (f"How many legs do twelve spiders have? {generate_text(4, 20)}", 2),
        ("Why did Bob visit Paris?", None),
        ("Low entropy. Define energy.", None),
        ("How many legs do 3 spiders", None),
    ]
    docs = frame(DOCS_SCHEMA, [(n, text) for n, (text, _) in enumerate(passages)])
    leaks = detect_contamination(
        docs, frame(ITEMS_SCHEMA, list(enumerate(items)))
    ).filter("contaminated")
    expected = [
        (n, item_id, 1.0)
        for n, (_, item_id) in enumerate(passages)
        if item_id is not None
    ]
    assert rows(leaks.select("doc_id", "item_id", "coverage")) == expected


def test_detects_items_regardless_of_case_and_context(frame):
    # Synthetic questions.
    flood_question = "Days after the flood who rebuilt the bridge"
    whale_question = (
        "Who wrote the novel about the white whale and when was it first printed?"
    )
    apples_template = "{0} buys {2} apples and gives {3} of them to {1}. How many apples does {0} keep after meeting {1}?"
    texts = [
        f"Quiz. {flood_question}",
        f"Quiz. 1. {flood_question}",
        whale_question.title(),
        apples_template.format("Mary", "Tom", 7, 2).lower(),
    ]
    texts.append("mary buys 7 apples and gives up.")
    benchmark = frame(
        ITEMS_SCHEMA,
        list(
            enumerate(
                [
                    flood_question,
                    whale_question,
                    apples_template.format("Ann", "Bob", 5, 3),
                ]
            )
        ),
    )
    leaks = detect_contamination(
        frame(DOCS_SCHEMA, list(enumerate(texts))), benchmark
    ).filter("contaminated")
    assert rows(leaks.select("doc_id", "item_id")) == [(0, 0), (1, 0), (2, 1), (3, 2)]
    assert values(leaks.filter("changed_slots > 0")) == [3]


def test_matches_brute_force_alignment_on_random_variants(frame):
    rng = random.Random(0)
    names = "Ann Bob Cat Dan Eve Fay Gus Hal".split()
    slots = ["{0}", "{2}", "{1}", "{3} km", "{0}", "{1}"]
    templates = [
        " ".join(
            f"{generate_text(9 * n + i, 4)} {slot}" for i, slot in enumerate(slots)
        )
        for n in range(16)
    ]

    def fill_template(template: str) -> str:
        return template.format(*rng.sample(names, 2), *rng.sample(range(99), 2))

    def contains_item(words: list[str], item_tokens: list[str]) -> bool:
        alignments = (
            zip(item_tokens, words[start:], strict=False)
            for start in range(len(words) - len(item_tokens) + 1)
        )
        return any(
            all(token in (word, *names) or token.isdigit() for token, word in alignment)
            for alignment in alignments
        )

    items = list(map(fill_template, templates[:8]))
    case_transforms = [str, str.lower, str.upper]
    texts = [
        rng.choice(case_transforms)(
            f"{generate_text(-n, n % 9)} {fill_template(rng.choice(templates))} {generate_text(n, 5)}"
        )
        for n in range(60)
    ]
    pairs = ((doc_id, item_id) for doc_id in range(60) for item_id in range(8))
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if contains_item(texts[doc_id].lower().split(), items[item_id].split())
    ]
    leaks = detect_contamination(
        frame(DOCS_SCHEMA, list(enumerate(texts))),
        frame(ITEMS_SCHEMA, list(enumerate(items))),
    ).filter("contaminated")
    assert (
        rows(leaks.select("doc_id", "item_id")) == expected and 20 < len(expected) < 40
    )


def test_shared_boilerplate_is_not_flagged_and_index_fanout_is_capped(frame):
    instruction = "Read the question below with care and then answer it in a single word or short phrase."
    benchmark = frame(
        ITEMS_SCHEMA, [(n, f"{instruction} {generate_text(n, 6)}") for n in range(200)]
    )
    texts = [f"{instruction} {generate_text(1000 + n, 30)}" for n in range(50)] + [
        f"{instruction} {generate_text(7, 6)}"
    ]
    leaks = detect_contamination(
        frame(DOCS_SCHEMA, list(enumerate(texts))), benchmark
    ).filter("contaminated")
    assert rows(leaks.select("doc_id", "item_id", "coverage")) == [(50, 7, 1.0)]
    assert (
        max(
            n
            for _, n in rows(
                index_benchmark(benchmark, 8, 10)
                .groupBy("hash")
                .agg(count_distinct("item.id"))
            )
        )
        <= 10
    )


def test_detects_items_with_shared_template_or_only_boilerplate(frame):
    template_items = [
        (
            n,
            QUESTION_TEMPLATE.format(
                "Ann", f"{n} km", "Bob", "500 km", "Ann", "Ann", "Bob"
            ),
        )
        for n in range(30)
    ]
    shared_prefix_items = [
        (30 + n, f"{generate_text(0, 12)} {generate_text(n, n)}") for n in range(15)
    ]
    texts = [
        QUESTION_TEMPLATE.format("Cat", "77 m", "Dan", "78 m", "Cat", "Cat", "Dan"),
        template_items[12][1],
    ]
    texts += [generate_text(0, 12), generate_text(0, 11)]
    leaks = detect_contamination(
        frame(DOCS_SCHEMA, list(enumerate(texts))),
        frame(ITEMS_SCHEMA, template_items + shared_prefix_items),
    ).filter("contaminated")
    assert rows(leaks.select("doc_id", "item_id")) == [(0, 0), (1, 12), (2, 30)]


def test_single_words_and_common_phrases_are_reported_but_not_flagged(frame):
    texts = [
        "she said yes and left",
        "see page 42 for more",
        *(f"{generate_text(n, 5)} thank you" for n in range(11)),
    ]
    result = detect_contamination(
        frame(DOCS_SCHEMA, list(enumerate(texts))),
        frame(ITEMS_SCHEMA, [(1, "Yes"), (2, "42"), (3, "Thank you")]),
    )
    assert rows(result.select("contaminated", "item_id")) == [
        (False, 1),
        (False, 2),
        *[(False, 3)] * 11,
    ]


def test_detects_verbatim_passages_when_prefilter_is_saturated(frame, monkeypatch):
    monkeypatch.setattr(decontamination, "SIEVE_ROWS", 2)
    items = [(n, generate_text(n, 8 + n)) for n in range(30)]
    texts = [
        f"{generate_text(100 + n, n)} {items[n][1] if n % 3 == 0 else ''} {generate_text(200 + n, 29 - n)}"
        for n in range(30)
    ]
    leaks = detect_contamination(
        frame(DOCS_SCHEMA, list(enumerate(texts))), frame(ITEMS_SCHEMA, items)
    ).filter("contaminated")
    expected = [
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, item in items
        if item in text
    ]
    assert rows(leaks.select("doc_id", "item_id")) == expected and len(expected) == 10


def test_handles_edge_cases_and_column_collisions(cluttered):
    numbers = " ".join(map(str, range(40)))
    docs = cluttered(
        DOCS_SCHEMA,
        [
            *EDGE_CASE_ROWS,
            (1, f"{LONG_TEXT} {QUESTION}"),
            (905, QUESTION),
            (None, QUESTION),
            (2, numbers),
        ],
    )
    benchmark = cluttered(
        ITEMS_SCHEMA,
        [
            (5, QUESTION),
            (4, QUESTION),
            (4, QUESTION),
            (1, None),
            (None, ""),
            (2, numbers),
        ],
    )
    result = detect_contamination(docs, benchmark)
    assert result.count() == len(EDGE_CASE_ROWS) + 4
    assert rows(result.filter("contaminated").select("doc_id", "item_id")) == [
        (None, 4),
        (1, 4),
        (2, 2),
        (905, 4),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(frame):
    assert (
        rows(
            detect_contamination(
                frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, QUESTION)])
            )
        )
        == []
    )
    assert rows(
        detect_contamination(
            frame(DOCS_SCHEMA, [(1, QUESTION)]), frame(ITEMS_SCHEMA, [])
        )
    ) == [(1, False, None, 0.0, 0, 0)]
