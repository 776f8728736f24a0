"""DuckDB SQL reference queries for :mod:`clickrank.jobs.scoring`, where expressible in SQL."""

from clickrank.jobs.common_sql import LOG_CTES, TWO_TOWER_CTES

TWO_TOWER_SCORES = (
    f"WITH {LOG_CTES}, {TWO_TOWER_CTES} SELECT line_no, pos, label, score FROM scored"
)
