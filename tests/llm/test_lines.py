"""Passage removal against a plain scan in document order."""

from __future__ import annotations

import random

from tagtrail.llm.lines import PARAGRAPH_WORDS, RUN_WORDS, drop_repeated_passages

SCHEMA = "doc_id long, text string, version string, gone string, i int"


def plain_scan(rows):
    """Later places of paragraphs and of long runs of line pairs, in order of doc_id and position."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        if text is None:
            out[i] = (None, 0)
            continue
        lines, gone = text.split("\n"), set()
        full = [k for k, line in enumerate(lines) if line.strip(" ")]
        words = lambda k: lines[k].count(" ") + 1
        run = []
        for k, nxt in zip(full, [*full[1:], None], strict=False):
            if words(k) >= PARAGRAPH_WORDS:
                if lines[k] in seen:
                    gone.add(k)
                seen.add(lines[k])
            pair = nxt is not None and (lines[k], lines[nxt])
            if pair in seen:
                run = [*(run or [k]), nxt]
            if pair not in seen or nxt == full[-1]:
                if sum(map(words, run)) >= RUN_WORDS:
                    gone |= set(run)
                run = []
            if pair:
                seen.add(pair)
        out[i] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    return out


def test_planted_passages(spark):
    # Made-up texts: random lines with passages of several lengths put in between.
    rng = random.Random(4)
    line = lambda n: " ".join(f"w{rng.randrange(10**7)}" for _ in range(n))
    passages = [[line(n) for n in sizes] for sizes in ([6, 7], [12, 9, 20], [60], [5, 5, 5, 5], [24], [3, 4])]
    rows = [(1, None), (2, ""), (3, "\n\n\n"), (4, "one line"), (5, "one line"), (6, "a b\n\nc d"), (7, "a b\n\nc d")]
    for i in range(10, 60):
        parts = [line(rng.randrange(1, 40)) for _ in range(rng.randrange(5))]
        for p in rng.sample(passages, rng.randrange(4)):
            parts[rng.randrange(len(parts) + 1):0] = p + [""] * rng.randrange(2)
        rows.append((i, "\n".join(parts)))
    rows += [(70, rows[-1][1]), (71, line(30) + "\n" + "\n".join(line(3) for _ in range(20_000)))]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "v", "g", 5) for i, t in rows], SCHEMA)
    got = drop_repeated_passages(df)
    assert got.columns == [*df.columns, "lines_removed"]
    got = got.collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == plain_scan(rows)
    assert {(r.version, r.gone, r.i) for r in got} == {("v", "g", 5)}
    assert drop_repeated_passages(df.limit(0)).count() == 0


def test_repeated_and_unnumbered_rows(spark):
    text = "x " * 40 + "\nshort"
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = drop_repeated_passages(df).collect()
    assert len(got) == 3
    assert text.split("\n")[0] in "\n".join(r.text for r in got)


def test_passages_of_short_lines_and_without_spaces(spark):
    # Made-up passages: many short lines, and lines in scripts that put no spaces between words.
    short = "\n".join(f"line {k} of verse" for k in range(15))
    chinese = "春天来了花都开了\n小河里的冰也化了\n孩子们在草地上跑"
    thai = "วันนี้อากาศดีมากและท้องฟ้าแจ่มใส\nเราจึงออกไปเดินเล่นที่สวนสาธารณะ"
    paragraph = "山上的树很高" * 12
    notice = "all rights\nreserved"
    passages = [short, chinese, thai, paragraph, notice, "版权\n所有"]
    rows = [(10 * k + c, f"own {k} {c}\n{p}\nend {k} {c}") for k, p in enumerate(passages) for c in range(2)]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, p in enumerate(passages):
        assert got[10 * k] == rows[2 * k][1]
        assert got[10 * k + 1] == (rows[2 * k + 1][1] if k >= 4 else f"own {k} 1\nend {k} 1")
