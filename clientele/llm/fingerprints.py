"""Document fingerprints from closed syncmers.

A run of k words is an anchor if the least hash among its inner runs of s words
lies at its beginning or end. Whether a run is chosen depends on its own words
alone, so an edit elsewhere in the text never moves the anchors of an untouched
passage, and equal passages have equal anchors at matching distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.llm.columns import bound

RUN = 5
INNER = 2


def words(text: Column) -> Column:
    """Words between ASCII white space, with A-Z in lower case; none for a null or empty text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.filter(F.split(folded, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def anchors(text: Column, run: int = RUN, inner: int = INNER) -> Column:
    """Closed syncmers of ``text``: an array of ``at`` (word position) and ``hash``, in order.

    A text in which no run is chosen, as in those with fewer than ``run`` words
    or none, has one anchor: the hash of all its words.
    """
    last = run - inner

    def chosen(word: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word) - inner)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(inner))))

        def pick(h: Column) -> Column:
            runs = F.slice(h, 1, F.size(word) - run + 1)
            marked = F.transform(
                runs,
                lambda first, i: F.when(
                    F.least(first, F.get(h, i + last)) <= F.least(*(F.get(h, i + k) for k in range(1, last))),
                    F.struct(i.alias("at"), F.xxhash64(first, *(F.get(h, i + k) for k in range(inner, last + 1, inner)), F.get(h, i + last)).alias("hash")),
                ),
            )
            return F.filter(marked, lambda a: a.isNotNull())

        return bound(hashes, pick)

    whole = lambda word: F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(F.array_join(word, " ")).alias("hash")))

    def found(word: Column) -> Column:
        some = F.when(F.size(word) >= run, chosen(word))
        return bound(some, lambda a: F.when(F.size(a) > 0, a).otherwise(whole(word)))

    return bound(words(text), found)


def fingerprint(found: Column) -> Column:
    """Anchors as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(found, lambda a: F.lower(F.lpad(F.hex(a["hash"].bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Twice the anchors that two texts share over those that they have, from 0 to 1; repeats count once."""

    def shared(a: Column, b: Column) -> Column:
        return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))

    distinct = lambda found: F.array_distinct(F.transform(found, lambda a: a["hash"]))
    return bound(distinct(one), lambda a: bound(distinct(other), lambda b: shared(a, b)))
