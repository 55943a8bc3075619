"""Column functions against brute-force versions written with the standard library."""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import functions as F
from quayside.plans import news

BLOCKS = ("div", "article", "section", "footer", "header", "nav", "body", "html", "li", "td")


def scan_paragraphs(page: str) -> list[str]:
    """Brute-force reading of the paragraph rules, one character position at a time."""
    low = page.lower()
    i, kept = 0, []
    while i < len(page):
        if low.startswith("<!--", i):
            j = low.find("-->", i + 4)
            i = len(page) if j < 0 else j + 3
            continue
        m = re.match(r"<(script|style)\b[^>]*>", low[i:])
        if m:
            j = low.find(f"</{m.group(1)}", i + m.end())
            if j < 0:
                i = len(page)
            else:
                k = low.find(">", j)
                i = len(page) if k < 0 else k + 1
            continue
        kept.append(page[i])
        i += 1
    text = "".join(kept)
    low = text.lower()
    starts = [m for m in re.finditer(r"<p(?=[\s/>])[^>]*>", low)]
    out = []
    for m in starts:
        rest = low[m.end():]
        ends = [len(rest)]
        for pat in (r"<p(?=[\s/>])[^>]*>", r"</p\s*>", r"</(?:" + "|".join(BLOCKS) + r")\s*>"):
            e = re.search(pat, rest)
            if e:
                ends.append(e.start())
        inner = text[m.end(): m.end() + min(ends)]
        inner = html.unescape(re.sub(r"<[^>]*>", "", inner))
        inner = re.sub(r"\s+", " ", inner).strip()
        if inner:
            out.append(inner)
    return out


def test_page_paragraphs_match_scanner(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/news_pages.parquet")
    got = {(r.url, r.fetched_at): (r.n_paragraphs, r.text) for r in news.page_paragraphs(pages).collect()}
    raw = pages.where("html IS NOT NULL").collect()
    assert len(got) == len(raw)
    for r in raw:
        paras = scan_paragraphs(r.html)
        assert got[(r.url, r.fetched_at)] == (len(paras), " ".join(paras))


def test_paragraph_edge_cases(spark):
    # Made-up pages for the test: no <p>, a <p> inside a script, an unclosed paragraph
    # closed by a block end, entities and nested tags.
    pages = [
        "<html><body><div>no paragraphs</div></body></html>",
        "<script>var a='<p>ad</p>';</script><p>Real &amp; kept</p>",
        "<div><p>first<p>second</div><p>third &#233;t&eacute;",
        "<P class='x'>Mixed <b>case</b>\n  tags</P><!-- <p>gone</p> -->",
    ]
    df = spark.createDataFrame([(f"u{i}", p) for i, p in enumerate(pages)], "url string, html string").withColumn(
        "fetched_at", F.lit(None).cast("timestamp_ntz")
    )
    got = {r.url: r.text for r in news.page_paragraphs(df).collect()}
    assert got == {
        "u0": "",
        "u1": "Real & kept",
        "u2": "first second third été",
        "u3": "Mixed case tags",
    }


def vincenty_km(lat1, lon1, lat2, lon2):
    a, f = 6378.137, 1 / 298.257223563
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if ss == 0:
            return 0.0
        cs = sinU1 * sinU2 + cosU1 * cosU2 * cl
        sig = math.atan2(ss, cs)
        sa = cosU1 * cosU2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * sinU1 * sinU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m) - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * A * (sig - ds)
