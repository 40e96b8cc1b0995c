"""Disguised personal data in texts that hold one disguise only."""

from __future__ import annotations

import time

import pytest

from clientele.llm import personal_data

# All addresses and numbers are made up for the test.
ALONE = [
    ("plus 49 170 1234567", "phone"),
    ("bob ( @ ) example.com", "email"),
    ("bob < at > example.com", "email"),
    ("bob\t{  AT  }\texample.com", "email"),
    ("+49 170 one two three 4567", "phone"),
    ("10.0.0.seven", "ip"),
]


@pytest.mark.parametrize(("text", "kind"), ALONE)
def test_a_disguise_is_found_without_others_in_the_text(text, kind):
    _, found = personal_data.find_spans(text)
    assert found == [(kind, 0, len(text))]
    assert personal_data.find_spans(text + " anecdote")[1] == found
    assert personal_data.mask(text, found) == f"<{kind}>"


def test_plain_text_is_searched_for_look_alikes_in_one_pass():
    text = "Grüße, plain words and nothing else. " * 30_000
    begun = time.process_time()
    assert personal_data.UNUSUAL.search(text) is None
    assert time.process_time() - begun < 0.5


def test_rare_characters_that_stand_for_themselves_hide_nothing():
    assert all(personal_data.UNUSUAL.search(sign) for sign in personal_data.LOOK_ALIKES)
    bold = "𝐛𝐨𝐛@example.com"  # made up for the test
    assert personal_data.find_spans(f"😀 {bold}") == ([], [("email", 2, 2 + len(bold))])
    assert personal_data.find_spans("😀 bob@example.com 😀") == ([("email", 2, 17)], [])
