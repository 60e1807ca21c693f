"""The curation joins: in-state facilities with their municipality, the
services they offer and the people who work there.

All joins are inner equi-joins on exact text, as the registry delivers it:
no trimming, case folding or zero padding. NULL or unmatched keys drop a row,
and repeated rows or keys multiply rows; nothing is deduplicated, so the
curated tables keep the registry's bag semantics.

Every function accepts ``keys``: extra columns (``PERIODO``) that scope the
month-bound tables. With ``keys=()`` the inputs are one month's snapshot; with
``keys=("PERIODO",)`` the same plan curates many months in one job, joining
on the month as well, instead of looping month by month on the driver. Lookups
that hold the keys, because every month brings its own, are joined on them too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthreg.functions.codes import int_code
from healthreg.functions.periods import stamp

FACILITY_COLUMNS = ("CO_UNIDADE", "NO_FANTASIA", "NO_BAIRRO", "NO_MUNICIPIO", "CO_MUNICIPIO", "CO_SIGLA_ESTADO", "CO_CEP")

WORKFORCE_COLUMNS = (
    "CO_UNIDADE",
    "CO_PROFISSIONAL_SUS",
    "NO_PROFISSIONAL",
    "CO_CBO",
    "TP_SUS_NAO_SUS",
    "DS_ATIVIDADE_PROFISSIONAL",
    "NO_FANTASIA",
    "NO_BAIRRO",
    "NO_MUNICIPIO",
    "CO_MUNICIPIO",
    "CO_SIGLA_ESTADO",
    "CO_CEP",
)

SERVICES_COLUMNS = ("CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", "DS_CLASSIFICACAO_SERVICO")

# Columns each raw table must provide to the curation.
REQUIRED_COLUMNS = {
    "tbEstabelecimento": ("CO_UNIDADE", "CO_MUNICIPIO_GESTOR", "CO_ESTADO_GESTOR", "NO_FANTASIA", "NO_BAIRRO", "CO_CEP"),
    "tbMunicipio": ("CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO"),
    "tbCargaHorariaSus": ("CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS"),
    "tbAtividadeProfissional": ("CO_CBO", "DS_ATIVIDADE_PROFISSIONAL"),
    "tbDadosProfissionalSus": ("CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL"),
    "rlEstabServClass": ("CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO"),
    "tbClassificacaoServico": ("CO_SERVICO_ESPECIALIZADO", "CO_CLASSIFICACAO_SERVICO", "DS_CLASSIFICACAO_SERVICO"),
}


def _held(lookup: DataFrame, keys: Sequence[str]) -> list[str]:
    return [key for key in keys if key in lookup.columns]


def state_code(column: str = "CO_ESTADO_GESTOR"):
    """The managing state as an integer, NULL when the text is not one."""
    return int_code(column)


def in_state(facilities: DataFrame, state: int = 35) -> DataFrame:
    """Facilities whose managing state reads as the integer ``state``.

    The test is numeric, so '035' and ' 35 ' qualify, while 'SP', '' and
    '35.0' are dropped without raising, whatever the ANSI setting.
    """
    return facilities.where(state_code() == F.lit(state))


def facility_municipality(
    facilities: DataFrame,
    municipalities: DataFrame,
    state: int | None = 35,
    keys: Sequence[str] = (),
) -> DataFrame:
    """In-state facilities joined to their managing municipality.

    One row per pair of a facility row and a municipality row with
    ``CO_MUNICIPIO = CO_MUNICIPIO_GESTOR``. With ``state=None`` no state
    filter applies and the facility's state integer is kept as ``STATE``.
    """
    keys = list(keys)
    fac = facilities if state is None else in_state(facilities, state)
    extra = [state_code().alias("STATE")] if state is None else []
    fac = fac.select(*keys, *extra, "CO_UNIDADE", "NO_FANTASIA", "NO_BAIRRO", "CO_CEP", "CO_MUNICIPIO_GESTOR")
    fac = fac.withColumnRenamed("CO_MUNICIPIO_GESTOR", "CO_MUNICIPIO")
    own = _held(municipalities, keys)
    joined = fac.join(municipalities.select(*own, "CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO"), [*own, "CO_MUNICIPIO"], "inner")
    out = [*keys, *(["STATE"] if state is None else []), *FACILITY_COLUMNS]
    return joined.select(*out)


def at_places_of(assignments: DataFrame, facilities: DataFrame) -> DataFrame:
    """The assignments whose facility code begins like that of any of the given
    facilities. A code begins with its municipality's six digits, so there are
    few beginnings, and assignments elsewhere are left out before any shuffle."""
    places = facilities.select(F.substring("CO_UNIDADE", 1, 6).alias("_place")).distinct()
    return assignments.withColumn("_place", F.substring("CO_UNIDADE", 1, 6)).join(F.broadcast(places), "_place", "left_semi").drop("_place")


def workforce(
    assignments: DataFrame,
    facilities: DataFrame,
    occupations: DataFrame,
    professionals: DataFrame,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Work assignments at the given (already curated) facilities, with the
    occupation description and the professional's name.

    ``facilities`` is the output of :func:`facility_municipality`. Its texts and
    the occupation's make rows several times wider, so they are joined last:
    only codes and names are shuffled. Where the facilities are those of one state, pass assignments
    through :func:`at_places_of` first.
    ``carry`` names extra facility columns (such as ``STATE``) to keep.
    """
    keys = list(keys)
    a = assignments.select(*keys, "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS")
    own = _held(occupations, keys)
    occ = occupations.select(*own, "CO_CBO", "DS_ATIVIDADE_PROFISSIONAL")
    prof = professionals.select(*keys, "CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL")
    joined = (
        a.join(prof, [*keys, "CO_PROFISSIONAL_SUS"], "inner")
        .join(facilities, [*keys, "CO_UNIDADE"], "inner")
        .join(occ, [*own, "CO_CBO"], "inner")
    )
    return joined.select(*keys, *carry, *WORKFORCE_COLUMNS)


def services(
    offered: DataFrame,
    classes: DataFrame,
    facilities: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Service classes offered by the given (curated) facilities, with the
    class description.

    The class join uses both key columns, so class '7' does not match '007'.
    The facility join is a join, not a filter: a facility listed twice
    doubles its services. Only the facility key is taken from that side.
    """
    keys = list(keys)
    s = offered.select(*keys, "CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO")
    own = _held(classes, keys)
    c = classes.select(
        *own,
        F.col("CO_SERVICO_ESPECIALIZADO").alias("CO_SERVICO"),
        F.col("CO_CLASSIFICACAO_SERVICO").alias("CO_CLASSIFICACAO"),
        "DS_CLASSIFICACAO_SERVICO",
    )
    f = facilities.select(*keys, "CO_UNIDADE")
    joined = s.join(f, [*keys, "CO_UNIDADE"], "inner").join(c, [*own, "CO_SERVICO", "CO_CLASSIFICACAO"], "inner")
    return joined.select(*keys, *SERVICES_COLUMNS)


def stamped(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Append ``DATA_INGESTAO`` (one date for the whole run)."""
    return stamp(df, as_of)
