"""DataFrames shared across jobs, derived on demand from the club's raw tables."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from turnout.operators import (
    catalogue,
    cleaning,
    fan_records,
    histories,
    resolution,
    segments,
)
from turnout.sources.estate import ClubTables


class Season(ClubTables):
    """The club's tables with derived fixtures, holders and attendance. All DataFrames are lazy.

    ``at_matches`` and ``in_window`` return the same season with its scans filtered, so that the
    filter is applied at the source, before any join.
    """

    window_size = catalogue.LAPSE_WINDOW

    def replacing(self, **tables: DataFrame) -> Self:
        season = super().replacing(**tables)
        season.window_size = self.window_size
        return season

    def with_window(self, window_size: int) -> Self:
        """Return a copy of this season with a lapse window of ``window_size`` fixtures."""
        season = self.replacing()
        season.window_size = window_size
        return season

    @cached_property
    def window(self) -> list[int]:
        """The ids of the recent fixtures used to determine whether a holder has lapsed."""
        return catalogue.get_recent_fixture_ids(self.products, self.window_size)

    @cached_property
    def fixtures(self) -> DataFrame:
        return catalogue.number_fixtures(self.products)

    @cached_property
    def at_matches(self) -> Self:
        match_scans_df = catalogue.filter_rows_by_product_type(
            self.scans, self.products, catalogue.MATCH
        )
        return self.replacing(access_scan=match_scans_df)

    @cached_property
    def in_window(self) -> Self:
        return self.replacing(access_scan=self.scans_at(self.window))

    @cached_property
    def clean_lines(self) -> DataFrame:
        return cleaning.clean_ticket_lines(self.lines, self.products)

    @cached_property
    def season_lines(self) -> DataFrame:
        return segments.season_lines(self.lines, self.products)

    @cached_property
    def seats(self) -> DataFrame:
        return segments.get_held_seats(self.season_lines)

    @cached_property
    def holders(self) -> DataFrame:
        return self.seats.select("fan_id").distinct()

    @cached_property
    def credits(self) -> DataFrame:
        barcode_visits_df = resolution.aggregate_barcode_visits(self.scans)
        return resolution.credit_visits(barcode_visits_df, self.lines, self.transfers)

    @cached_property
    def visits(self) -> DataFrame:
        """Resolved (attendee, product) pairs. Not deduplicated, to avoid a shuffle before aggregating."""
        return resolution.select_visits_by_role(self.credits)

    @cached_property
    def naive_visits(self) -> DataFrame:
        return segments.naive_visits(
            resolution.aggregate_barcode_visits(self.scans), self.season_lines
        )

    @cached_property
    def attendance(self) -> DataFrame:
        return resolution.fan_attendance(self.credits)

    @cached_property
    def compared(self) -> DataFrame:
        """Every holder, with lapsed flags based on naive and resolved attendance."""
        naive_visits_df = self.in_window.naive_visits
        resolved_visits_df = self.in_window.visits
        return segments.compare_segments(
            self.seats, naive_visits_df, resolved_visits_df, self.window
        )

    @cached_property
    def histories(self) -> DataFrame:
        """Every holder's ``resolved`` attendance history."""
        return histories.build_holder_histories(
            self.seats, self.fixtures, resolved=self.visits
        )

    @cached_property
    def compared_histories(self) -> DataFrame:
        """Every holder's ``naive`` and ``resolved`` attendance history."""
        return histories.build_holder_histories(
            self.seats, self.fixtures, naive=self.naive_visits, resolved=self.visits
        )

    @cached_property
    def records(self) -> DataFrame:
        """Every fan's tickets, attendance and spend."""
        return fan_records.build_season_records(
            self.fans, self.clean_lines, self.at_matches.visits, self.cashless
        )
