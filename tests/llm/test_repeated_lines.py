import random
import re

from tests.llm.support import documents, sentence, table
from voltledger.llm.repeated_lines import LINE_END, LINE_START, remove_repeated_lines


def cleaned(spark, rows, **options):
    return {r["doc_id"]: (r["text"], r["removed_words"]) for r in remove_repeated_lines(table(spark, rows), **options).collect()}


def test_later_passages_go_and_the_first_stays(spark):
    rng = random.Random(5)
    passage = ". ".join(" ".join(f"p{i}{j}" for j in range(6)) for i in range(12)) + "."
    texts = {i: (f"{' '.join(f'a{i}x{k}' for k in range(30))} ", f" {' '.join(f'b{i}x{k}' for k in range(30))}.\nEnd{i}.") for i in range(6)}
    rows = [(i, a + passage + b) for i, (a, b) in texts.items()] + [(9, sentence(rng, 300))]
    got = cleaned(spark, rows)
    assert got[0] == (rows[0][1], 0) and got[9] == (rows[-1][1], 0)
    for i in range(1, 6):
        left = got[i][0]
        assert got[i][1] >= 60 and "p50 p51" not in left
        assert all(w in left for w in (texts[i][0] + texts[i][1]).split())  # nothing else is lost


def test_repeats_within_a_text_and_short_notices(spark):
    passage = " ".join(f"w{i}," for i in range(30)) + "\n"
    notice = "All rights, reserved, here.\n"
    rows = [(1, "Start.\n" + passage + "middle\n" + passage + "end"), (2, notice + "one"), (3, notice + "two")]
    assert cleaned(spark, rows)[3] == ("two", 4)
    got = cleaned(spark, rows, least_words=20)
    assert got[1] == ("Start.\n" + passage + "middle\nend", 30)
    assert got[2] == (notice + "one", 0) and got[3] == (notice + "two", 0)


def test_odd_rows(spark):
    copy = "\n".join(f"line {i} of this text" for i in range(50))
    rows = [(1, copy), (2, copy), (3, None), (4, ""), (None, copy), (5, "a\n" * 50_000), (6, "\n\n\n"), (7, "é" * 100_000)]
    got = cleaned(spark, rows)
    assert got[1] == (copy, 0) and got[2] == ("", 250) and got[None] == (copy, 0)
    assert got[3] == (None, 0) and got[4] == ("", 0) and got[6] == ("\n\n\n", 0) and got[7][1] == 0
    assert len(got[5][0]) <= 8
    assert cleaned(spark, []) == {}
    frame = remove_repeated_lines(table(spark, [(1, copy), (1, copy)]))
    assert frame.columns == ["doc_id", "text", "lang", "n_hit", "id", "removed_words"] and frame.count() == 2


def test_texts_that_share_an_id_are_cleaned_apart(spark):
    copy, other = ("\n".join(f"{name} {i} stands here" for i in range(30)) for name in ("copy", "other"))
    rows = remove_repeated_lines(table(spark, [(1, copy), (2, copy), (2, other), (2, other)])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == [(1, copy), (2, ""), (2, other), (2, other)]


def plain(rows):
    """The same by hand: lines in lists, windows in a dictionary."""
    seen, out = {}, {}
    for doc, text in sorted(rows):
        lines = re.split(LINE_START, text)
        if "".join(lines) != text:
            raise AssertionError("lines lose text")
        ended = [x.rstrip(" ") for x in re.split(LINE_END, text)]
        drop = set()
        for at in range(len(ended) - 2):
            if seen.setdefault(tuple(ended[at:at + 3]), (doc, at)) != (doc, at):
                drop.update((at, at + 1, at + 2))
        out[doc] = "".join(x for i, x in enumerate(lines) if i not in drop)
    return out


def test_whole_table_matches_a_plain_version(spark, data_root):
    docs = [(d, t) for d, t in documents(data_root) if t]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, docs)).collect()}
    assert got == plain(docs)
