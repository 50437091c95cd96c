"""Default settings for the site and its recommendation lists."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

# URL path prefix that precedes an article's title.
PATH_PREFIX = "/index.php/"
ARTICLE_NAMESPACE = 0

# Algorithm labels used in the recommendations table.
NAVIGATION = "user-navigation-based"
CONTENT_V1 = "content-based-v1"
CONTENT_V2 = "content-based-v2"
HYBRID = "hybrid"
REFRESHED_ALGORITHMS = (NAVIGATION, CONTENT_V2, HYBRID)

MAX_RECOMMENDATIONS = 30
# Inactivity timeout: a longer gap between a user's hits starts a new session.
SESSION_GAP_MINUTES = 30
# Hits that take longer than this to reach the log are treated as late data.
ALLOWED_LATENESS_MINUTES = 30


@dataclass(frozen=True)
class WhitelistRules:
    """Rules that determine which pages are eligible for recommendations.

    ``excluded_titles`` is a case-sensitive LIKE pattern. ``text_prefix`` is the prefix that a
    revision's text must start with to qualify, ignoring ASCII case.

    If ``whitelist_from`` names an output folder, its stored whitelist is used as is and no
    revisions, texts or categories are read. Jobs that build, update or explain a whitelist ignore it.
    """

    namespace: int = ARTICLE_NAMESPACE
    excluded_titles: str = "%(Nano)%"
    text_prefix: str = "{{Infobox"
    categories: tuple[str, ...] = (
        "Operational_Issues",
        "Human_Performance",
        "Accidents_and_Incidents",
        "Glossary",
    )
    whitelist_from: str | None = None


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of UTC dates. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def months(cls, first: date, last: date) -> DateWindow:
        """Return the window from the start of ``first``'s month to the end of ``last``'s month."""
        return cls(
            first.replace(day=1), last.replace(day=monthrange(last.year, last.month)[1])
        )

    @property
    def dates(self) -> tuple[date | None, date | None]:
        return self.start, self.end

    def afterwards(self) -> DateWindow:
        """Return the open-ended window that starts the day after this one ends."""
        if self.end is None:
            raise ValueError("nothing comes after a window without an end")
        return DateWindow(self.end + timedelta(days=1))


DEFAULT_RULES = WhitelistRules()
ANALYSIS_WINDOW = DateWindow(date(2014, 4, 1), date(2015, 4, 1))
ALL_TIME = DateWindow()
