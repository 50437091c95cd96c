"""Synthetic test data for a small site that consists mostly of edge cases."""

import json
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import permutations
from pathlib import Path

from seealso.settings import CONTENT_V1, CONTENT_V2, NAVIGATION
from tests.support import write_inputs

WINDOW = (date(2014, 4, 1), date(2015, 4, 1))
PREVIOUS_YEAR = (date(2013, 4, 1), date(2014, 4, 1))
LOADED_AT = datetime(2015, 4, 2, tzinfo=UTC)
HUGE_ID = 2**62 + 1
DELETED_PAGE_ID = 9_999
MINUTE = timedelta(minutes=1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def path(title: str) -> str:
    return f"/index.php/{title}"


def response(title: str, rows, operator: str = "==") -> str:
    segment = f"sessions::condition::ga:pagePath{operator}{path(title)}".replace(
        ",", "\\,"
    )
    return json.dumps({"query": {"segment": segment}, "rows": rows})


class SiteBuilder:
    """Collects the rows of the input tables."""

    def __init__(self) -> None:
        self.tables = defaultdict(list, stop_words=[("the",), ("and",)])

    def page(self, page_id, title, categories=("Glossary",), namespace=0) -> None:
        self.tables["wiki_page"].append((page_id, namespace, title))
        self.tables["wiki_category"] += [(page_id, name) for name in categories]

    def text(self, content: str | bytes) -> int:
        raw = content if isinstance(content, bytes) else content.encode()
        return self._add_numbered("wiki_text", raw)

    def edit(self, page_id, text_id, timestamp="20140101000000") -> None:
        self._add_numbered("wiki_revision", page_id, text_id, timestamp)

    def article(self, page_id, body="", title=None, **page_options) -> None:
        self.page(page_id, title or f"P{page_id}", **page_options)
        self.edit(page_id, self.text("{{Infobox}}" + body))

    def hit(self, user, ts, page_path, delay=timedelta(seconds=1)) -> None:
        self._add_numbered("page_hits", user, ts, page_path, (ts or LOADED_AT) + delay)

    def visit(self, user, start: datetime, titles) -> None:
        for step, title in enumerate(titles):
            self.hit(user, start + step * MINUTE, path(title))

    def report(self, kind, body, status=200, window=WINDOW) -> None:
        fetched_at = LOADED_AT - len(self.tables["saved_reports"]) * MINUTE
        self._add_numbered("saved_reports", kind, *window, fetched_at, status, body)

    def recommend(self, source, target, score, algorithm, loaded=LOADED_AT) -> None:
        self._add_numbered(
            "stored_recommendations", source, target, score, algorithm, loaded
        )

    def write(self, folder: Path) -> str:
        return write_inputs(folder, **self.tables)

    def _add_numbered(self, table: str, *values) -> int:
        self.tables[table].append((len(self.tables[table]) + 1, *values))
        return len(self.tables[table])


def write_edge_case_site(folder: Path) -> str:
    site, rng = SiteBuilder(), random.Random(7)
    titles = {
        0: "Main_Page",
        -5: "A,B!=C",
        HUGE_ID: "Café_(nano)",
        1: "Velmora_Checklist",
    }
    titles |= {page_id: f"P{page_id}" for page_id in range(2, 40)}
    _add_articles(site, titles, rng)
    _add_edge_case_revisions(site)
    _add_hits(site, titles, rng)
    _add_reports(site, titles, rng)
    _add_earlier_runs(site, titles, rng)
    _add_redirects(site)
    for table in ("page_hits", "saved_reports", "lineitem"):
        site.tables[table] += site.tables[table][::7]
    for records in site.tables.values():
        rng.shuffle(records)
    return site.write(folder)


def _add_articles(
    site: SiteBuilder, titles: dict[int, str], rng: random.Random
) -> None:
    words = [
        "the",
        "Runway",
        "ICE",
        "café",
        "café",
        "ﬁre",
        "x",
        "m²",
        "a_b",
        "風路",
        "p12",
    ]
    words += [f"word{n}" for n in range(40)]
    shared_body = "runway ice wind " * 20
    bodies = {
        2: "",
        3: "the and",
        4: "'''bold''' o'''f '''' text== Further Reading ==cut== Further Reading ==too",
        5: "==Further Reading== stays}} twice 🚧",
        **dict.fromkeys((6, 7, 8, 9), shared_body),
        10: shared_body + "drift " * 2,
        11: shared_body + "drift " * 4,
        12: shared_body * 2,
    }
    for page_id, title in titles.items():
        body = bodies.get(page_id, " ".join(rng.choices(words, k=rng.randint(1, 12))))
        categories = rng.sample(["Glossary", "Human_Performance"], rng.randint(1, 2))
        site.article(page_id, body, title, categories=categories)
        site.tables["documents"].append((page_id, body or None))
        targets = rng.sample([*titles.values(), "Nowhere"], rng.randint(0, 3))
        site.tables["wiki_link"] += [
            (page_id, rng.choice([0, 0, 1]), target) for target in targets
        ]
    site.tables["wiki_link"] += [
        (0, 0, "Main_Page"),
        (0, 0, "P2"),
        (0, 1, "P2"),
        (DELETED_PAGE_ID, 0, "P3"),
    ]
    site.tables["wiki_link"] += [(n, 0, f"P{n + 1}") for n in range(2, 12)]
    site.tables["wiki_link"] = sorted(set(site.tables["wiki_link"]))


def _add_edge_case_revisions(site: SiteBuilder) -> None:
    site.article(50, "talk runway", "P2", namespace=1)
    site.article(51, "tiny runway", "Short_(Nano)")
    site.article(52, "unfiled ice unknown", categories=["glossary"])
    for page_id in range(53, 63):
        site.page(page_id, f"P{page_id}")
    old_id = site.text("{{Infobox}}old wind")
    new_id = site.text("{{INFOBOX {{a}}b}}new ice")
    # Deliberately invalid UTF-8 and an unclosed infobox.
    malformed_id = site.text(b"{{infobox caf\xe9 \xff\xf0\x9f ice \xed\xa0\x80")
    plain_id = site.text(" {{Infobox}}wind runway")
    revisions_by_page = {
        53: [(old_id, "2014"), (new_id, "201505")],
        54: [(old_id, "2013"), (new_id, "2014"), (old_id, "201505")],
        55: [(new_id, "2013"), (old_id, "2014"), (malformed_id, "201505")],
        56: [(new_id, "2014"), (new_id, "2014"), (old_id, "2014"), (plain_id, "2016")],
        57: [(plain_id, "2014"), (DELETED_PAGE_ID, "2015")],
        58: [(site.text(b""), "2014")],
        59: [(site.text("{{İnfobox}}ice"), "2014")],
        60: [(new_id, "2012"), (old_id, "2013"), (new_id, "2014")],
        DELETED_PAGE_ID: [(new_id, "2014")],
    }
    for page_id, revisions in revisions_by_page.items():
        for text_id, timestamp in revisions:
            site.edit(page_id, text_id, timestamp.ljust(14, "0"))
    site.text("unused")


def _add_hits(site: SiteBuilder, titles: dict[int, str], rng: random.Random) -> None:
    page_names = [*titles.values(), "P52", "p2", "P2?x=1", ""]
    popular_pages = page_names[:6]
    for _ in range(120):
        start = at("2014-03-20") + rng.randrange(430 * 24 * 60) * MINUTE
        visited_pages = rng.choices(
            popular_pages * 12 + page_names, k=rng.randint(1, 7)
        )
        site.visit(rng.choice([-1, HUGE_ID, *range(50)]), start, visited_pages)
    site.visit(77, at("2014-06-30 23:30"), page_names + [f"Junk{n}" for n in range(20)])
    site.visit(77, at("2014-08-01"), popular_pages)

    microsecond = timedelta(microseconds=1)
    session_gap = 30 * MINUTE
    hit_offsets = [
        (0 * session_gap, "P2"),
        (0 * session_gap, "P3"),
        (session_gap, "P4"),
        (2 * session_gap + microsecond, "P2"),
    ]
    for user in (77, 78):
        for offset, title in hit_offsets:
            site.hit(user, at("2014-11-02 08:45") + offset, path(title))
        for boundary in (at("2014-04-01"), at("2015-04-02")):
            site.hit(user, boundary - microsecond, path("P5"))
            site.hit(user, boundary, path("P6"))
    site.visit(79, at("2014-05-01 10:00"), ["P20", "P21"])
    site.visit(79, at("2014-05-01 10:50"), ["P20", "P21"])
    site.hit(79, at("2014-05-01 10:25"), "", delay=timedelta(days=330))
    site.hit(80, at("2014-05-02"), "/search", delay=-MINUTE)
    site.hit(None, at("2014-05-02"), path("P2"))
    site.hit(80, None, path("P3"))
    site.hit(80, at("2014-05-02"), None)

    for order_key in range(20):
        part_keys = rng.choices(
            [None, *range(25)], k=30 if order_key == 0 else rng.randint(1, 6)
        )
        site.tables["lineitem"] += [(order_key, part_key) for part_key in part_keys]


def _add_reports(site: SiteBuilder, titles: dict[int, str], rng: random.Random) -> None:
    page_names = [*list(titles.values())[:9], "P52", "Unknown"]
    counts = [
        "0",
        "007",
        "3",
        "12",
        "250",
        "9" * 18,
        "9" * 19,
        "-4",
        "1.5",
        "",
        "5\n",
        "٣",
        None,
    ]
    for _ in range(90):
        title = rng.choice(page_names)
        operator = rng.choice(["==", "!="])
        window = rng.choice([WINDOW, WINDOW, WINDOW, PREVIOUS_YEAR])
        site.report(
            "totals", response(title, [[rng.choice(counts)]], operator), window=window
        )
        path_rows = [
            [path(rng.choice(page_names)), rng.choice(counts)] for _ in range(4)
        ]
        site.report(
            "paths", response(title, [*path_rows, [], ["/"]], operator), window=window
        )
    valid_body = response("P2", [["1"]])
    site.report("totals", valid_body, status=503)
    site.report("totals", valid_body, status=None)
    for body in (
        None,
        "",
        "[]",
        "null",
        "{}",
        valid_body[:-1],
        valid_body + "x",
        valid_body.replace("pageP", "p"),
    ):
        site.report("totals", body)
    for edge_case_rows in (None, [], [[]], "x", ["x"], [["1"], None], {"a": [1]}):
        site.report("totals", response("P30", edge_case_rows))


def _add_earlier_runs(
    site: SiteBuilder, titles: dict[int, str], rng: random.Random
) -> None:
    page_ids = [*list(titles)[:8], 50, 52, DELETED_PAGE_ID]
    for window in (WINDOW, PREVIOUS_YEAR):
        for page_id in rng.sample(page_ids, 9):
            counts = rng.choice([0, 3, 40, 900]), rng.choice([None, 0, 50, 7000])
            site.tables["stored_page_stats"].append(
                (page_id, *counts, *window, LOADED_AT)
            )
        for pair in [(1, 1), *rng.sample(list(permutations(page_ids, 2)), 60)]:
            counts = rng.choice([1, 3, 3, 60]), rng.choice([None, 5])
            site.tables["stored_pair_stats"].append(
                (*pair, *counts, *window, LOADED_AT)
            )

    for algorithm, max_score in [
        (NAVIGATION, 9.99),
        (CONTENT_V1, 0.9),
        (CONTENT_V2, 0.9),
    ]:
        for pair in [(1, 1), *rng.sample(list(permutations(page_ids, 2)), 60)]:
            site.recommend(
                *pair, rng.choice([0.0, 0.1, 0.21, 0.41, max_score]), algorithm
            )
    for target in titles:
        site.recommend(30, target, rng.choice([0.0, 0.3]), CONTENT_V2)
    site.recommend(30, 2, -0.5, NAVIGATION)
    site.recommend(6, 7, 0.9, CONTENT_V2)
    for label in ("Content-Based-V2", "a/b=c 100%", "007", ""):
        site.recommend(2, 3, 0.5, label, loaded=at("2014-11-02 08:30:00.000001"))


def _add_redirects(site: SiteBuilder) -> None:
    texts = [
        "#REDIRECT [[Main Page#Top|x]] ]]",
        "#redirect[[R100]]",
        "#Redirect  [[R101|a]]",
    ]
    texts += [
        "#REDIRECT [[p2]]",
        "#REDIRECT [[R103]]",
        "#REDIRECT [[]]",
        "#REDIRECT [[P61]]",
    ]
    texts += [
        f"#REDIRECT [[R{target}]]"
        for target in (107, 109, 108, 109, 102, *range(111, 118))
    ]
    texts += [
        " #REDIRECT [[P2]]",
        "#REDIRECT\n[[P2]]",
        "#REDIRECT [[P2]",
        "#REDİRECT [[P2]]",
    ]
    for page_id, text in enumerate(texts, start=100):
        site.page(page_id, f"R{page_id}", categories=[])
        site.edit(page_id, site.text("#REDIRECT [[P3]]"))
        site.edit(page_id, site.text(text))
        site.hit(None, None, path(f"R{page_id - page_id % 3}"))
