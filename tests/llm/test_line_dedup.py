"""Boilerplate lines against exact counts of the sites that carry them."""

from collections import defaultdict

from plantpulse.llm.line_dedup import remove_boilerplate


SPACES = " \t\n\x0b\x0c\r"


def counted(docs, least):
    sites = defaultdict(set)
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            if line.strip(SPACES) and site is not None:
                sites[line.strip(SPACES)].add(site)
    for doc_id, text, _ in docs:
        if text is None:
            yield doc_id, None, 0, 0
            continue
        lines = text.split("\n")
        kept = [x for x in lines if len(sites[x.strip(SPACES)]) < least]
        applies = any(x.strip(SPACES) for x in kept)
        yield doc_id, "\n".join(kept) if applies else text, len(lines), len(lines) - len(kept) if applies else 0


def result(frame):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in frame.collect()), key=str)


def test_given_tables(spark, sf001, odd):
    for folder, least in ((sf001, 3), (odd, 10)):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        want = sorted(counted([(r.doc_id, r.text, r.source) for r in docs.collect()], least), key=str)
        assert result(remove_boilerplate(docs, least_sites=least)) == want
    assert least == 10 and any(w[3] for w in counted([(r.doc_id, r.text, r.source) for r in docs.collect()], 3))


def test_thresholds_and_odd_rows(spark):
    rows = [(i, f"own text of number {i}\n common \nnearly\n", f"s{i % 12}") for i in range(40)]
    rows += [(50, "common", "s1"), (51, None, "s2"), (52, "", None), (53, "common\nown text of another", None), (54, "a long unique line here\ncommon\ncommon", "s1"), (54, "a long unique line here\ncommon\ncommon", "s1")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n_removed int")
    for least in (12, 13):
        assert result(remove_boilerplate(docs, least_sites=least)) == sorted(counted(rows, least), key=str)
    assert remove_boilerplate(docs.limit(0)).collect() == []


def test_a_short_page_loses_a_long_notice(spark):
    notice = "All rights reserved, and this notice goes on for much longer than the page itself."
    rows = [(i, f"page {i}\n{notice}", f"s{i}") for i in range(10)] + [(10, f"{notice}\n\n{notice}", "s1")]
    got = result(remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert got == sorted([(i, f"page {i}", 2, 1) for i in range(10)] + [(10, rows[10][1], 3, 0)], key=str)


def test_line_ends_of_both_kinds(spark):
    rows = [(i, ("page {}\r\n\r\nnotice\r\nend {}" if i % 2 else "page {}\n\n\tnotice\nend {}").format(i, i), f"s{i}") for i in range(12)]
    got = result(remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert got == sorted([(i, f"page {i}\r\n\r\nend {i}" if i % 2 else f"page {i}\n\nend {i}", 4, 1) for i in range(12)], key=str)
