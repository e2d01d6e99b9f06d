import random
from collections import Counter

import pytest

from cohortlens.llm.frames import url_host
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.runtime import create_local_df, settings
from tests.llm.corpus import make_documents, extra_columns_preserved, with_extra_columns
from tests.rows import collect_row_counts, column


def reference_line_dedup(
    pages: list[tuple], max_ratio: float, min_pages: int
) -> Counter:
    pages_per_host = Counter(host for host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for host, text in pages
        for line in {x.strip() for x in (text or "").split("\n")}
    )
    result = Counter()
    for host, text in pages:
        lines = (text or "").split("\n")
        frequent_lines = [
            x
            for x in lines
            if x.strip() and host and doc_freq[host, x.strip()] >= min_pages
        ]
        dropped = [
            x
            for x in frequent_lines
            if doc_freq[host, x.strip()] / pages_per_host[host] > max_ratio
        ]
        result[
            host, text and "\n".join(x for x in lines if x not in dropped), len(dropped)
        ] += 1
    return result


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_matches_reference_implementation(spark, broadcast_limit):
    rng = random.Random(1)
    line_pool = [
        "menu",
        " menu\r",
        "Menu",
        "",
        " ",
        "é",
        *(f"line {i}" for i in range(40)),
    ]
    weights = [12, 4, 1, 9, 3, 6, *[1] * 40]
    hosts = ["big"] * 200 + ["small"] * 12 + ["tiny"] * 2 + [None] * 9
    pages = [
        (host, "\n".join(rng.choices(line_pool, weights, k=rng.randint(0, 7))))
        for host in hosts
    ]
    pages += [("big", None), ("small", None), pages[0], pages[0]]
    pages.append(("big", "\n".join(["menu", *map(str, range(30_000))])))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = drop_boilerplate_lines(
            create_local_df(spark, pages, "site string, text string"),
            "site",
            max_ratio=0.15,
        )
        assert collect_row_counts(result) == reference_line_dedup(pages, 0.15, 3)


def test_ratio_is_per_host_and_lines_at_max_ratio_are_kept(spark):
    pages = [
        (f"https://A.example:8080/{n}", f"half\nmost\n{n}" if n < 3 else f"most\n{n}")
        for n in range(6)
    ]
    pages += [(f"http://user@b.example?{n}", "most" if n < 3 else "") for n in range(9)]
    df = create_local_df(spark, pages, "url string, text string")
    texts = column(
        drop_boilerplate_lines(df, url_host("url"), max_ratio=0.5), "text", "url"
    )
    assert texts == ["most"] * 3 + [""] * 6 + [
        "half\n0",
        "half\n1",
        "half\n2",
        "3",
        "4",
        "5",
    ]


def test_empties_boilerplate_only_pages_and_preserves_extra_columns(spark):
    extra_columns = ("host", "pages", "lookup_key", "LOOKUP_VALUE", "lines_before")
    docs = with_extra_columns(
        make_documents(spark, ["same"] * 3, ids=[None, 1, 1]),
        *extra_columns,
        "n_lines_dropped",
    )
    result = drop_boilerplate_lines(docs, "source")
    assert result.columns == docs.columns and extra_columns_preserved(
        result, *extra_columns
    )
    assert collect_row_counts(result.select("text", "n_lines_dropped")) == {("", 1): 3}


def test_handles_long_pages_with_only_one_unique_line(spark):
    boilerplate = "\n".join(map(str, range(2**17 + 1)))
    result = drop_boilerplate_lines(
        make_documents(spark, [f"{boilerplate}\nown {n}" for n in range(3)]), "source"
    )
    assert collect_row_counts(result.select("text", "n_lines_dropped")) == {
        (f"own {n}", 2**17 + 1): 1 for n in range(3)
    }


def test_counting_duplicates_once_preserves_content_and_drops_footer(spark):
    texts = (
        ["story\nfooter"] * 50
        + [" story\r\nfooter", "a\nfooter", "b\nfooter", None, ""]
        + ["other"] * 200
    )
    result = drop_boilerplate_lines(
        make_documents(spark, texts), "source", max_ratio=0.4, copies_count_once=True
    )
    assert Counter(column(result, "text", "doc_id")) == Counter(
        text and text.partition("\n")[0] for text in texts
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(make_documents(spark, []), "source").collect() == []
