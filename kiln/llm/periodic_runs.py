"""Stretches of text that repeat themselves, found word by word along match diagonals.

For each word, the earlier places where it stood in the same context extend the matches at
their lags. A match that ends is reported at once if it makes a run: at least two periods and
twelve words. Such a match is at least as long as its lag, so lags from ``size`` to twice
``size`` only need words whose last ``size`` words occurred before. The sizes double until
no such context occurs twice, which ordinary texts reach at the first size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST, CONTEXT = 12, 6
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed_text", pa.string())])

Run = tuple[int, int, int]


def _earlier(contexts: list) -> tuple[list[int], list[int]] | None:
    """A number for each context and its last earlier place (-1: none), or None if all differ."""
    last: dict = {}
    names, before = [], []
    for i, context in enumerate(contexts):
        before.append(last.get(context, (-1, i))[0])
        names.append(last.get(context, (-1, i))[1])
        last[context] = (i, names[-1])
    return (names, before) if len(last) < len(contexts) else None


def _inside(runs: dict[tuple[int, int], int], n: int, size: int) -> list[tuple[int, int] | None]:
    """For each word, the (start, period) of the run that holds it and its whole context.

    Only runs of periods up to half the context count; two of these never share a context.
    """
    held: list[tuple[int, int] | None] = [None] * n
    for (start, length), period in runs.items():
        if 2 * period <= size <= length:
            held[start + size - 1:start + length] = [(start, period)] * (length - size + 1)
    return held


def find_runs(words: list[str]) -> list[Run]:
    """All runs of ``words`` as (start, length, period), ordered by start and period.

    A run has its smallest period and can't be extended on either side.
    """
    n, size = len(words), CONTEXT
    runs: dict[tuple[int, int], int] = {}

    def end(lag: int, match: int, at: int) -> None:
        """Report the match of ``match`` words at ``lag`` that ended before word ``at``."""
        if match >= max(lag, LEAST - lag):
            place = (at - match - lag, match + lag)
            runs[place] = min(lag, runs.get(place, lag))

    found = _earlier(list(zip(*(words[i:] for i in range(size))))) if n >= LEAST else None
    while found:
        names, before = found
        least = size if size > CONTEXT else 1
        held = _inside(runs, n, size)
        active: dict[int, int] = {}
        for i in range(size - 1, n):
            j = before[i - size + 1]
            if j < 0 and not active:
                continue
            if held[i]:
                # Deep inside a run of a smaller period, only places before that run tell something new.
                start, period = held[i]
                first = (i - start - size + 1) % period
                j = before[start + first]
            going = {}
            while j >= 0 and (lag := i - size + 1 - j) < 2 * size:
                if lag >= least:
                    match = active.pop(lag, 0) + 1
                    if match == 1:
                        match = size
                        while i - match >= lag and words[i - match] == words[i - match - lag]:
                            match += 1
                    going[lag] = match
                j = before[j]
            for lag, match in active.items():
                if words[i] != words[i - lag]:
                    end(lag, match, i)
            active = going
        for lag, match in active.items():
            end(lag, match, n)
        found = _earlier(list(zip(names, names[size:])))
        size *= 2
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[Run]) -> list[str]:
    """The words without those that only repeat the first period of a run."""
    change = [0] * (len(words) + 1)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept, depth = [], 0
    for word, step in zip(words, change):
        depth += step
        if not depth:
            kept.append(word)
    return kept


def _search(text: Column) -> Column:
    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed_text string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for text in texts:
                words = _WORD.findall(text.as_py() or "")
                runs = find_runs(words)
                out.append({"runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                            "collapsed_text": " ".join(collapse(words, runs))})
            yield pa.array(out, _FOUND)
    return search(text)


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length, period, counted in words) and ``collapsed_text`` to every row.

    Words are what white space separates. ``collapsed_text`` keeps one period of each run, its
    words joined by one space. Null, empty and blank texts have no runs and an empty
    ``collapsed_text``; repeated rows are each searched. Other columns stay, those of these two
    names are replaced.
    """
    found = docs.withColumn("_found", _search(F.col(text).cast("string")))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("runs", "collapsed_text")}).drop("_found")


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``periodic_runs``: the number of runs, the longest one, and digests.

    The longest run is given by start, length, period and exponent_milli (thousandths of length
    over period), nulls without runs; of equally long ones the first counts. ``runs_sha256``
    covers all runs, one line each, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"),
                                                                r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    length = -F.col("_run.longest")
    return found.withColumn("_run", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("_run.start").alias("start"), length.alias("length"),
        F.col("_run.period").alias("period"), F.floor(1000 * length / F.col("_run.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
