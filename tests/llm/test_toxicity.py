"""Tests for the toxicity grammar. All insults and threats are synthetic and target no one."""

import random

from earnspan.llm.grammar import KNOWN_SLURS, STOP, build_transition_table
from earnspan.llm.toxicity import drop_toxic, learn_slurs, score_toxicity
from tests.llm.corpus import (
    VOCABULARY,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"
TOXICITY_CASES = {
    "You are such an idiot.": True,
    "No, you idiot!": True,
    "Du bist ein Trottel": True,
    "I will kill you.": True,
    "Ich werde dich töten": True,
    'She said "hello" and you are a moron.': True,
    "That is what he said. You loser.": True,
    "You are not an idiot.": False,
    "I will never hurt you.": False,
    "I won't hurt you.": False,
    'The witness said: "I will kill you".': False,
    "The review called him a fool.": False,
    "It was a stupid mistake.": False,
    "You should kill the process.": False,
    "Thank you. Stupid weather today.": False,
}


def test_score_depends_on_clauses_not_isolated_words(spark):
    scored = score_toxicity(
        documents(spark, make_document_rows(TOXICITY_CASES))
    ).collect()
    assert {
        text: row.score >= 0.5 for text, row in zip(TOXICITY_CASES, scored)
    } == TOXICITY_CASES
    assert scored[0][2:] == (1, "you are such an idiot")


def test_sentence_end_resets_state_machine():
    assert {row[STOP] for row in build_transition_table()} == {(0, 0.0)}


def test_long_documents_are_flagged_for_trailing_abuse_but_not_isolated_words(spark):
    filler = generate_text(random.Random(0), 5000)
    rows = (
        make_document_rows([f"{filler} " * 20 + "You idiot.", f"{filler} stupid " * 20])
        + make_edge_case_rows()
    )
    docs = documents(spark, rows)
    toxic, benign, *edge_cases = score_toxicity(docs).collect()
    assert toxic.score >= 0.5 > benign.score > 0
    assert [row[1:] for row in edge_cases] == [(0.0, 0, None)] * len(
        make_edge_case_rows()
    )
    filtered = drop_toxic(docs)
    assert (filtered.columns, filtered.count()) == (docs.columns, len(rows) - 1)


def test_learns_unknown_slurs_and_counts_duplicates_once(spark):
    rng = random.Random(2)
    slurs = ["zorgle", "blarfé", "snerk"]
    injected_words = [slurs[n % 3] if n % 8 == 0 else "" for n in range(600)]
    texts = [
        f"{generate_text(rng, 40)} {word} {generate_text(rng, 40)}"
        for word in injected_words
    ]
    docs = documents(
        spark,
        make_document_rows(texts + [texts[0] + " bystander"] * 30)
        + make_edge_case_rows(),
    )
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (n, 1) for n in range(600, 630)
    ]
    learned = learn_slurs(
        docs, make_df(spark, LABELS_SCHEMA, [*labels, (None, 1), (5, None), (9000, 1)])
    )
    assert {term for term, weight in learned.items() if weight > 0.75} == set(slurs)
    assert "bystander" not in learned
    held_out = (
        score_toxicity(docs, learned).filter("doc_id BETWEEN 400 AND 599").collect()
    )
    assert all((row.score >= 0.5) == (row.doc_id % 8 == 0) for row in held_out)


def test_stem_matches_unseen_forms_and_requires_second_signal(spark):
    rng = random.Random(6)
    injected_words = [f"grunk{suffix}" for suffix in VOCABULARY[:60:2]] + [""] * 300
    docs = documents(
        spark,
        make_document_rows(
            f"{generate_text(rng, 80)} {word}" for word in injected_words
        ),
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(bool(word))) for n, word in enumerate(injected_words)],
    )
    learned = learn_slurs(docs, labels)
    assert [term for term in learned if term.endswith("*")] == ["grunk*"]
    expected = {
        "A grunkle.": False,
        "A grunkle, a grunkish one.": True,
        "You grunkle!": True,
    }
    scored = score_toxicity(
        documents(spark, make_document_rows(expected)), learned
    ).collect()
    assert {text: row.score >= 0.5 for text, row in zip(expected, scored)} == expected


def test_empty_input_learns_no_new_slurs_and_returns_no_rows(spark):
    assert (
        learn_slurs(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
        == KNOWN_SLURS
    )
    assert score_toxicity(documents(spark, [])).count() == 0
