"""Run a job or a named query on the input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import baskets, cards, catalog, feeds, listings
from gleanery.jobs.product_history import ProductHistory
from gleanery.operators.baskets.diets import BasketLimits
from gleanery.operators.cards.inference import PromptTemplates
from gleanery.operators.cards.notes import DEFAULT_DECK
from gleanery.operators.catalog.categories import limit_categories
from gleanery.operators.catalog.labels import Vocabulary
from gleanery.operators.catalog.products import ITALIAN_HEADERS
from gleanery.operators.feeds.collection import StopRules
from gleanery.operators.listings.valuation import DealRules
from gleanery.plans import discover_queries
from gleanery.session import build_session
from gleanery.sources.exports import write_table
from gleanery.sources.storage import Folder
from gleanery.sources.tables import (
    RAW_TABLES,
    validate_table_columns,
    read_inbox_stream,
    read_documents,
    read_table,
)
from gleanery.streaming import catalog as catalog_streams
from gleanery.streaming import feeds as feed_streams
from gleanery.streaming import listings as listing_streams

# A command's options and their defaults come from the signature of its method in ``CliCommands``.
OPTIONS = {
    "market": {"choices": listings.MARKETS},
    "limit_pages": {
        "action": "store_true",
        "help": "use only the first few pages of each crawl",
    },
    "renovation_sqm": {
        "type": float,
        "help": "renovation cost in euros per square metre",
    },
    "min_profit": {
        "type": float,
        "help": "the least profit in euros that makes a deal",
    },
    "path": {"help": "where the files are, or are to go"},
    "rename": {"nargs": "+", "metavar": "HEADER=COLUMN"},
    "min_similarity": {
        "type": float,
        "help": "from what score, up to 100, a misspelt nutrient label counts",
    },
    "lenient": {
        "action": "store_true",
        "help": "also credit partial matches and reordered words in labels",
    },
    "trial": {"type": int, "help": "limit a trial run to this many"},
    "scenarios": {
        "action": "store_true",
        "help": "solve the landed scenarios instead of the standard diet",
    },
    "min_items": {"type": int, "help": "the fewest products in a basket"},
    "max_items": {"type": int, "help": "the most products in a basket"},
    "max_kg": {"type": float, "help": "the most kilograms of one product"},
    "condiment_max_kg": {
        "type": float,
        "help": "the most kilograms of one oil or condiment",
    },
    "max_passes": {
        "type": int,
        "help": "after how many passes a hard search settles for the best basket so far",
    },
    "keep_days": {
        "type": int,
        "help": "for how many days superseded output is to be kept",
    },
    "cap": {"type": int, "help": "the most titles per feed; 0 for no cap"},
    "patience": {
        "type": int,
        "help": "after how many passes without a new title a feed ends",
    },
    "deck": {},
    "model": {
        "metavar": "MODULE:NAME",
        "help": "a function from prompts to replies, in place of landed drafts",
    },
    "explain": {
        "type": Path,
        "help": "a file with your own template for explaining a paragraph, {text}",
    },
    "cloze": {
        "type": Path,
        "help": "a file with your own template for putting gaps into an explanation, {text}",
    },
    "instalment": {
        "type": int,
        "help": "about how many replies a task may lose in a crash",
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


class CliCommands:
    """One public method per command. ``data`` holds the input tables, or one inbox directory per table for streams."""

    def __init__(
        self,
        spark: SparkSession,
        data: str,
        store: str,
        run_time: datetime,
        batch_mb: int | None = None,
    ):
        self._spark = spark
        self._data = data
        self._store = store
        self._run_time = run_time
        self._batch_bytes = batch_mb and batch_mb << 20
        self._homes = listings.ListingStore(spark, f"{store}/homes")
        self._groceries = catalog.CatalogStore(spark, f"{store}/groceries")

    def merge_sightings(self) -> None:
        """Insert new typed listings into the master tables."""
        listings.insert_new_listings(self._homes, *self._tables("listings"))

    def ingest_pages(
        self, market: str | None = None, limit_pages: bool = False
    ) -> None:
        """Insert new listings from crawled pages into the master tables."""
        listings.ingest_pages(
            self._homes,
            *self._tables("listing_pages", "zone_responses"),
            market,
            limit_pages,
        )

    def find_deals(
        self,
        renovation_sqm: float = DealRules.renovation_sqm,
        min_profit: float = DealRules.min_profit,
    ) -> None:
        """Value the stored listings, then record, alert on and report new deals."""
        listings.find_deals(
            self._homes, self._run_time, DealRules(renovation_sqm, min_profit)
        )

    def daily(
        self,
        renovation_sqm: float = DealRules.renovation_sqm,
        min_profit: float = DealRules.min_profit,
    ) -> None:
        """Ingest the pages of both markets, then find deals."""
        crawl_dfs = self._tables("listing_pages", "zone_responses")
        listings.run_daily(
            self._homes,
            *crawl_dfs,
            self._run_time,
            DealRules(renovation_sqm, min_profit),
        )

    def backtest_deals(
        self,
        renovation_sqm: float = DealRules.renovation_sqm,
        min_profit: float = DealRules.min_profit,
    ) -> None:
        """Evaluate each stored listing as of its first-seen date, and count how often the estimated profit held."""
        listings.backtest_deals(self._homes, DealRules(renovation_sqm, min_profit))

    def map_profit(self, renovation_sqm: float = DealRules.renovation_sqm) -> None:
        """Aggregate potential profit by province."""
        listings.write_profit_by_province(self._homes, DealRules(renovation_sqm))

    def import_master(self, path: str, market: str, rename: Sequence[str] = ()) -> None:
        """Import a CSV file of listings into a market's master table."""
        listings.import_master(
            self._homes, path, market, dict(pair.split("=") for pair in rename)
        )

    def export_masters(self, path: str) -> None:
        """Export the master tables as CSV."""
        listings.export_masters(self._homes.masters.read(), path)

    def map_categories(self) -> None:
        """Build category paths from the shop's menus."""
        catalog.build_category_map(self._groceries, *self._tables("category_nodes"))

    def map_menus(self) -> None:
        """Build category paths from each shop's latest valid raw menu response."""
        catalog.build_category_map_from_responses(
            self._groceries, *self._tables("menu_responses")
        )

    def export_category_urls(self) -> None:
        """Export the category page URLs listed in the sitemaps."""
        catalog.export_category_urls(self._groceries, *self._tables("sitemaps"))

    def build_catalog(
        self,
        min_similarity: float = Vocabulary.min_similarity,
        lenient: bool = False,
        trial: int | None = None,
    ) -> None:
        """Append the pending products, or a trial sample of them, to the catalogue."""
        vocabulary = Vocabulary(min_similarity=min_similarity, lenient=lenient)
        input_dfs = self._tables("sitemaps", "fetch_log")
        catalog.build_catalog(
            self._groceries,
            *input_dfs,
            self._products(),
            vocabulary=vocabulary,
            trial_size=trial,
        )

    def backfill_categories(self, trial: int | None = None) -> None:
        """Backfill missing catalogue categories from category pages. A trial run uses only the first categories."""
        (pages,) = self._tables("category_pages")
        pages = pages if trial is None else limit_categories(pages, trial)
        catalog.backfill_catalog(self._spark, self._groceries.catalog_path, pages)

    def update_catalog(self, path: str, rename: Sequence[str] = ()) -> None:
        """Append pending products to an external CSV catalogue using its headers, and backfill missing categories."""
        headers = dict(pair.split("=") for pair in rename) or ITALIAN_HEADERS
        catalog.update_catalog(
            self._groceries,
            path,
            *self._tables("sitemaps", "fetch_log", "category_pages"),
            headers,
        )

    def track_products(self, path: str | None = None) -> None:
        """Merge fetched responses into each product's version history, and export it if a path is given."""
        history = ProductHistory(self._spark, f"{self._groceries.root}/history")
        history.merge(*self._tables("fetch_log"))
        if path is not None:
            write_table(history.versions(), path)

    def plan_baskets(
        self, scenarios: bool = False, max_passes: int | None = None
    ) -> None:
        """Find the cheapest daily basket in every store."""
        scenarios_df = self._tables("scenarios")[0] if scenarios else None
        baskets.plan_baskets(
            *self._tables("products"),
            f"{self._store}/baskets",
            scenarios_df,
            max_passes,
        )

    def plan_catalog_basket(
        self,
        scenarios: bool = False,
        min_items: int = BasketLimits.min_items,
        max_items: int = BasketLimits.max_items,
        max_kg: float = BasketLimits.max_kg,
        condiment_max_kg: float = BasketLimits.condiment_max_kg,
        max_passes: int | None = None,
    ) -> None:
        """Find the cheapest daily basket in the previously built catalogue."""
        scenarios_df = self._tables("scenarios")[0] if scenarios else None
        limits = BasketLimits(min_items, max_items, max_kg, condiment_max_kg)
        baskets.plan_catalog_baskets(
            self._groceries.catalog(),
            f"{self._store}/baskets",
            scenarios_df,
            limits,
            max_passes,
        )

    def collect_feeds(
        self, cap: int = StopRules.cap, patience: int = StopRules.patience
    ) -> None:
        """Export each feed's distinct titles."""
        rules = StopRules(cap or None, patience)
        feeds.export_feeds(
            *self._tables("feed_snapshots"),
            f"{self._store}/feeds",
            self._run_time,
            rules,
        )

    def build_deck(
        self,
        deck: str = DEFAULT_DECK,
        model: str | None = None,
        trial: int = 0,
        explain: Path | None = None,
        cloze: Path | None = None,
        instalment: int = cards.PROMPT_BATCH_SIZE,
    ) -> None:
        """Add flashcards to a deck. A trial run sends only the first paragraphs of each document to the model."""
        store, (pages,) = cards.CardStore(
            self._spark, f"{self._store}/cards"
        ), self._tables("doc_pages")
        if model is None:
            cards.build_deck(store, pages, *self._tables("card_drafts"), deck)
        else:
            template_files = {"explain": explain, "cloze": cloze}
            prompts = PromptTemplates(
                **{
                    stage: file.read_text(encoding="utf-8")
                    for stage, file in template_files.items()
                    if file
                }
            )
            cards.build_deck_from_pages(
                store,
                pages,
                pkgutil.resolve_name(model),
                deck,
                trial,
                prompts,
                instalment,
            )

    def stream_listings(self) -> None:
        """Ingest incoming listings and update the recent supply view."""
        listing_streams.track_supply(self._homes, *self._arrivals("listings"))

    def stream_alerts(
        self,
        renovation_sqm: float = DealRules.renovation_sqm,
        min_profit: float = DealRules.min_profit,
    ) -> None:
        """Ingest incoming listings and alert on homes that now qualify as deals."""
        listing_streams.alert_on_deals(
            self._homes,
            *self._arrivals("listings"),
            DealRules(renovation_sqm, min_profit),
        )

    def stream_zones(self) -> None:
        """Join incoming listing cards with their zone lookups."""
        listing_streams.append_zone_lookups(
            self._homes, *self._arrivals("listing_pages", "zone_responses")
        )

    def stream_products(self) -> None:
        """Append products from incoming responses and update the hourly fetch health metrics."""
        catalog_streams.append_products(
            self._groceries, *self._arrivals("fetch_log"), self._products()
        )
        catalog_streams.update_fetch_health(
            self._groceries, *self._arrivals("fetch_log")
        )

    def stream_feeds(
        self, cap: int = StopRules.cap, patience: int = StopRules.patience
    ) -> None:
        """Store new titles from incoming feed snapshots."""
        rules = StopRules(cap or None, patience)
        feed_streams.collect_titles(
            f"{self._store}/feeds", *self._arrivals("feed_snapshots"), rules
        )

    def list_expired(self, keep_days: int = 30) -> None:
        """Print superseded output folders that are past their retention period. No job reads them any more."""
        for folder in Folder(self._spark, self._store).expired(
            self._run_time.date() - timedelta(days=keep_days)
        ):
            print(folder.path)

    def query(self, name: str, path: str | None = None) -> None:
        """Show the first rows of a named query, or write the full result as Parquet."""
        result = discover_queries()[name](self._spark, self._data)
        if path is None:
            result.show()
        else:
            write_table(result, path)

    def _tables(self, *names: str) -> list[DataFrame]:
        for name in names:
            validate_table_columns(self._spark, self._data, name)
        return [
            (read_documents if name in RAW_TABLES else read_table)(
                self._spark, self._data, name
            )
            for name in names
        ]

    def _arrivals(self, *names: str) -> list[DataFrame]:
        return [
            read_inbox_stream(
                self._spark, f"{self._data}/{name}", name, self._batch_bytes
            )
            for name in names
        ]

    def _products(self) -> DataFrame | None:
        return (
            self._tables("products")[0]
            if Folder(self._spark, f"{self._data}/products.parquet").exists()
            else None
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gleanery", description=__doc__)
    parser.add_argument(
        "--data",
        default="data",
        help="the folder of landed tables (default: %(default)s)",
    )
    parser.add_argument(
        "--store",
        default="store",
        help="the folder of histories and reports (default: %(default)s)",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time that reports show (default: now)",
    )
    parser.add_argument(
        "--batch-mb",
        type=int,
        help="the most megabytes of arrived files in one batch of a stream",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(CliCommands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            _add_options(subparser, method)
    return parser


def _add_options(subparser: argparse.ArgumentParser, method: Callable) -> None:
    subparser.set_defaults(method=method)
    for param in list(inspect.signature(method).parameters.values())[1:]:
        kwargs = (
            {"required": True}
            if param.default is param.empty
            else {"default": param.default}
        )
        subparser.add_argument(
            "--" + param.name.replace("_", "-"), **kwargs, **OPTIONS[param.name]
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    method, data, store, run_time = (
        options.pop(name) for name in ("method", "data", "store", "run_time")
    )
    spark = SparkSession.getActiveSession() or build_session()
    batch_mb = options.pop("batch_mb")
    method(
        CliCommands(spark, data, store, run_time or datetime.now(UTC), batch_mb),
        **options,
    )
