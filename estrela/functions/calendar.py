"""Calendar attributes of a date column, in Brazilian Portuguese.

All attributes are Spark built-ins over one date column; a NULL date gives
NULL attributes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Weekday names in lower case, Sunday to Saturday (Spark's dayofweek 1..7).
WEEKDAY_NAMES_PT = [
    "domingo", "segunda-feira", "terça-feira", "quarta-feira",
    "quinta-feira", "sexta-feira", "sábado",
]


def month_name(d: Column) -> Column:
    """Portuguese month name; NULL date gives NULL."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_PT]), F.month(d)))


def weekday_name(d: Column) -> Column:
    """Lower-case Portuguese weekday name; NULL date gives NULL."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_PT]), F.dayofweek(d)))


def week_of_month(d: Column) -> Column:
    """Week of the month with weeks turning on Saturday.

    floor((day + weekday of the month's first day - 1) / 7) + 1, with the
    weekday numbered Sunday 1 to Saturday 7.  A month that starts on a
    Saturday has no week 1, so the range is 1..6 (2024-06-01 gives 2).
    """
    first_weekday = F.dayofweek(F.trunc(d, "month"))
    return (F.floor((F.dayofmonth(d) + first_weekday - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")


def calendar_attributes(d: Column) -> dict[str, Column]:
    """The derived columns of the calendar dimension, in output order."""
    return {
        "ano": F.year(d),
        "trimestre": F.quarter(d),
        "mes": F.month(d),
        "dia": F.dayofmonth(d),
        "semana_do_mes": week_of_month(d),
        "semana_do_ano": F.weekofyear(d),
        "nome_do_mes": month_name(d),
    }
