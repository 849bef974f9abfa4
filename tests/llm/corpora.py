"""Small synthetic test corpora that cover edge-case rows."""

from random import Random

from tests.builders import make_df

# The last three column names collide with the operators' output or intermediate columns.
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, n_words string, spans string, `a.b` string"


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding columns with colliding names."""
    padded = [(*row, None)[:3] + ("x", "y", "z") for row in rows]
    return make_df(spark, DOCUMENT_SCHEMA, padded).repartition(num_partitions)


def with_edge_case_rows(texts):
    """Return rows for ``texts``, plus duplicate, superseded and null-id rows that add no document."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [*texts.items(), (doc_id, text), (doc_id, ""), (doc_id, None), (None, text)]


def prose(rng, num_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(rng, text, edit_rate):
    """Return a near-duplicate of ``text`` with random word substitutions, deletions and insertions."""
    edits = (
        lambda word: prose(rng, 1),
        lambda word: "",
        lambda word: f"{word} {prose(rng, 1)}",
    )
    return " ".join(
        rng.choice(edits)(word) if rng.random() < edit_rate else word
        for word in text.split()
    )


def make_texts_with_duplicates(seed=0):
    """Generate exact and near duplicates, shared passages, edge cases and very long texts.

    The texts are keyed by shuffled document ids.
    """
    rng = Random(seed)
    originals = [prose(rng, rng.randint(30, 200)) for _ in range(8)]
    passages = [prose(rng, num_words) for num_words in (9, 13, 19, 20, 21, 29, 55)]
    long_text = prose(rng, 30_000)
    texts = [
        *(
            edited(rng, rng.choice(originals), rng.choice([0, 0.005, 0.02, 0.1]))
            for _ in range(70)
        ),
        *(edited(rng, originals[0], 0.01) for _ in range(60)),
        *(
            f"{prose(rng, rng.randrange(25))} {rng.choice(passages)} {prose(rng, 3)}"
            for _ in range(50)
        ),
        *(prose(rng, rng.randrange(150), vocabulary=2) for _ in range(30)),
        *[
            long_text,
            edited(rng, long_text, 0.002),
            "again " * 3000,
            "a" * 9000,
            "a" * 8999 + "b",
        ],
        *[
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "\0",
            "é🙂日本語\N{NO-BREAK SPACE}" * 20,
        ]
        * 2,
        f" \n{originals[1].replace(' ', '\t\v\f\r ')}\n",
        originals[2].upper(),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    return dict(zip(ids, texts))
