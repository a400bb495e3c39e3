"""Training windows against a plain cut of the whole corpus."""

import pytest

from cragweave.operators import sequences


@pytest.mark.parametrize("length,stride,shifted", [(24, 3, False), (5, 7, False), (25, 25, True), (2000, 3, False)])
def test_windows_cut_the_sorted_corpus(spark, length, stride, shifted):
    found = sorted({f"{chr(97 + i % 26)}{'rock ' * (i % 4)}{i}" for i in range(90)} | {"a", "b", "a wall " * 30 + "end"})
    corpus = "".join(name + "\n" for name in found)
    ids = {c: i for i, c in enumerate(sorted(set(corpus)))}
    codes = [ids[c] for c in corpus]
    names = spark.createDataFrame([(name,) for name in found], "name string").repartition(5)
    rows = sequences.windows(names, sequences.char_vocabulary(names), length, stride, shifted).collect()
    assert sorted(map(tuple, rows)) == [
        (s, codes[s:s + length], codes[s + 1:s + length + 1] if shifted else codes[s + length])
        for s in range(0, len(codes) - length, stride)]


def test_windows_of_no_names(spark):
    names = spark.createDataFrame([], "name string")
    assert sequences.windows(names, sequences.char_vocabulary(names)).isEmpty()
