"""Assembles the star from raw inputs: dimensions first, then the fact, then cleaning.

Everything here is lazy: the functions compose DataFrames into one logical
plan, and Catalyst prunes the columns a report does not read and plans the
dimension joins as broadcasts when the dimensions are small.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from arboreal.operators.cleaning import clean_inventory
from arboreal.schema import DIM_DISTRICT, DIM_NEIGHBOURHOOD, DIM_PARK, DIM_SPECIES, FACT
from arboreal.sources.dimensions import (
    LoadResult,
    load_districts,
    load_neighbourhoods,
    load_parks,
    load_species,
)
from arboreal.sources.inventory import Dimensions, load_inventory
from arboreal.sources.raw import RawInputs, read_inputs


@dataclass(frozen=True)
class Star:
    """The tree fact and its four dimensions, and the fact's summary once it was made."""

    fact: DataFrame
    species: DataFrame
    districts: DataFrame
    neighbourhoods: DataFrame
    parks: DataFrame
    summary: DataFrame | None = None

    def counted(self) -> DataFrame:
        """What reports without single trees read: the summary if there is one, else the fact."""
        return self.fact if self.summary is None else self.summary

    def tables(self) -> dict[str, DataFrame]:
        return {
            DIM_DISTRICT: self.districts,
            DIM_NEIGHBOURHOOD: self.neighbourhoods,
            DIM_PARK: self.parks,
            DIM_SPECIES: self.species,
            FACT: self.fact,
        }

    def dimensions(self) -> Dimensions:
        return Dimensions(self.species, self.districts, self.neighbourhoods, self.parks)

    def with_fact(self, fact: DataFrame) -> Star:
        return replace(self, fact=fact, summary=None)


@dataclass(frozen=True)
class LoadedInputs:
    """Results of the five loads, before cleaning."""

    species: LoadResult
    districts: LoadResult
    neighbourhoods: LoadResult
    parks: LoadResult
    trees: LoadResult

    def dimensions(self) -> Dimensions:
        return Dimensions(
            self.species.accepted,
            self.districts.accepted,
            self.neighbourhoods.accepted,
            self.parks.accepted,
        )

    def rejected(self) -> DataFrame:
        """Every rejected input row or tree, with the rules it broke."""
        out = self.districts.rejected
        for r in (self.neighbourhoods, self.parks, self.species, self.trees):
            out = out.unionByName(r.rejected)
        return out

    def uncleaned_star(self) -> Star:
        d = self.dimensions()
        return Star(self.trees.accepted, d.species, d.districts, d.neighbourhoods, d.parks)

    def star(self) -> Star:
        """The star the reports read: loaded dimensions and the cleaned fact."""
        star = self.uncleaned_star()
        return star.with_fact(clean_inventory(star.fact))


def load_dimensions(raw: RawInputs) -> tuple[LoadResult, LoadResult, LoadResult, LoadResult]:
    return (
        load_species(raw.species),
        load_districts(raw.districts),
        load_neighbourhoods(raw.neighbourhoods),
        load_parks(raw.parks),
    )


def load_all(raw: RawInputs) -> LoadedInputs:
    species, districts, neighbourhoods, parks = load_dimensions(raw)
    dims = Dimensions(species.accepted, districts.accepted, neighbourhoods.accepted, parks.accepted)
    return LoadedInputs(species, districts, neighbourhoods, parks, load_inventory(raw.trees, dims))


def load_folder(spark: SparkSession, source_dir: str) -> LoadedInputs:
    return load_all(read_inputs(spark, source_dir))


def star_from_folder(spark: SparkSession, source_dir: str) -> Star:
    """The cleaned star built from the raw tables of ``source_dir``."""
    return load_folder(spark, source_dir).star()
