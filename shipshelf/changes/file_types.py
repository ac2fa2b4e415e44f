"""Classify changed files by path. In both rule sets, the first match wins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from shipshelf.functions.conditions import any_of, first_match
from shipshelf.functions.text import ascii_lower

MIGRATION = "database-migration"
API_CONTRACT = "api-contract"
BACKEND = "backend"
FRONTEND = "frontend"
INFRASTRUCTURE = "infrastructure"
DOCS = "docs"
OTHER = "other"


@dataclass(frozen=True)
class PathRule:
    """A rule that assigns a file type to paths matching any of its substrings, suffixes or LIKE patterns."""

    type: str
    contains: Sequence[str] = ()
    endings: Sequence[str] = ()
    patterns: Sequence[str] = ()

    def matches(self, path: Column) -> Column:
        return any_of(
            [
                *map(path.contains, self.contains),
                *map(path.endswith, self.endings),
                *map(path.like, self.patterns),
            ]
        )


# Test selection rules, applied to lowercased paths. Matching is broad: package.json counts as frontend.
SELECTION_RULES = (
    PathRule(MIGRATION, contains=("migrations/", "versions/", "alembic/")),
    PathRule(
        API_CONTRACT,
        contains=(
            "openapi.yaml",
            "openapi.json",
            ".proto",
            "swagger.yaml",
            "swagger.json",
        ),
    ),
    PathRule(
        FRONTEND,
        contains=(
            "templates/",
            "static/",
            "frontend/",
            ".css",
            ".js",
            ".html",
            ".tsx",
            ".vue",
        ),
    ),
    PathRule(DOCS, contains=("docs/", ".md", ".rst"), endings=("md", "rst")),
    PathRule(BACKEND, endings=(".py", ".go", ".java", ".rb", ".rs", ".ts")),
)

# Case-sensitive rules for the pull request analysis comment.
ANALYSIS_RULES = (
    PathRule(MIGRATION, contains=("migrations/",), endings=(".sql",)),
    PathRule(API_CONTRACT, endings=("openapi.yaml", "openapi.yml", ".proto")),
    PathRule(BACKEND, endings=(".py", ".go", ".java"), patterns=("%src/%.ts",)),
    PathRule(
        FRONTEND, contains=("web/", "frontend/"), endings=(".tsx", ".css", ".html")
    ),
    PathRule(INFRASTRUCTURE, contains=("k8s/", "charts/", "Dockerfile", "workflows/")),
    PathRule(DOCS, contains=("docs/",), endings=(".md",)),
)


def classify(path: Column, rules: Sequence[PathRule]) -> Column:
    """Return the file type of the first rule that matches ``path``, or 'other' if none does."""
    return first_match(
        {rule.type: rule.matches(path) for rule in rules}, otherwise=OTHER
    )


def selection_type(path: Column) -> Column:
    """Classify ``path`` for test selection, ignoring case."""
    return classify(ascii_lower(path), SELECTION_RULES)


def analysis_type(path: Column) -> Column:
    """Classify ``path`` for the analysis comment."""
    return classify(path, ANALYSIS_RULES)
