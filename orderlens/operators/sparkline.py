"""Daily KPI series and their sparkline rendering (coordinates, polyline, SVG).

Windows here partition by the series key (a customer state), so one task
holds one state's days: at most one row per calendar day, whatever the
number of items behind them.  The daily aggregation runs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.measures import REVENUE
from orderlens.operators.views import VIEW_CTES

WIDTH = 150
HEIGHT = 50


def kpi_daily_trend(executive: DataFrame, by: tuple[str, ...] = ("customer_state",),
                    measure: Column | None = None) -> DataFrame:
    """A measure per group and date, with the lowest and highest daily value of the group."""
    value = measure if measure is not None else F.sum("total_item_value").cast(REVENUE)
    daily = executive.groupBy(*by, "date").agg(value.alias("value"))
    series = Window.partitionBy(*by)
    return daily.select(*by, "date", "value", F.min("value").over(series).alias("lo"),
                        F.max("value").over(series).alias("hi"))


def sparkline_coordinates(trend: DataFrame, by: tuple[str, ...] = ("customer_state",),
                          width: int = WIDTH, height: int = HEIGHT) -> DataFrame:
    """Scale dates to x in [0, width] and values to y in [0, height], truncating.

    Multiplication happens before integer division, on whole days and whole
    cents, so the result is exact; a zero range gives 0.
    """
    series = Window.partitionBy(*by)
    framed = trend.select(*by, "date", "value", "lo", "hi",
                          F.min("date").over(series).alias("_first"),
                          F.max("date").over(series).alias("_last"))
    x = F.expr(f"CASE WHEN _last = _first THEN 0 ELSE "
               f"({width} * datediff(date, _first)) div datediff(_last, _first) END")
    y = F.expr(f"CASE WHEN hi = lo THEN 0 ELSE "
               f"({height} * (CAST(value * 100 AS BIGINT) - CAST(lo * 100 AS BIGINT))) div "
               f"(CAST(hi * 100 AS BIGINT) - CAST(lo * 100 AS BIGINT)) END")
    return framed.select(*by, "date", x.cast("int").alias("x"), y.cast("int").alias("y"))


def largest_triangles(series: list[tuple], points: int) -> list[tuple]:
    """At most ``points`` of a series of (place, value, ...) that keep its shape.

    The first, last, lowest and highest point always stay.  The others come one
    from each of equally long stretches: the one that spans the largest triangle
    with the point kept before it and the mean of the next stretch.
    """
    if len(series) <= points:
        return series
    last = len(series) - 1
    kept = {0, last, *(choose(range(len(series)), key=lambda n: series[n][1]) for choose in (min, max))}
    stretches = points - 4
    edges = [1 + n * (last - 1) // stretches for n in range(stretches + 1)] + [last + 1]
    before = series[0]
    for start, end, after in zip(edges, edges[1:], edges[2:]):
        ahead = series[end:max(after, end + 1)]
        x, y = (sum(point[axis] for point in ahead) / len(ahead) for axis in (0, 1))
        best = max(range(start, end), key=lambda n: abs((before[0] - x) * (series[n][1] - before[1])
                                                        - (before[0] - series[n][0]) * (y - before[1])))
        before = series[best]
        kept.add(best)
    return [series[n] for n in sorted(kept)]


def sampled_trend(trend: DataFrame, by: tuple[str, ...] = ("customer_state",), points: int = WIDTH) -> DataFrame:
    """The days of a trend that a sparkline of ``points`` pixels can show, with all columns of the trend.

    Series of at most ``points`` days stay whole.  A series has one row for each
    day, so it fits in a task whatever the number of items behind it.
    """
    day = F.struct(F.unix_date("date").cast("double").alias("place"), F.col("value").cast("double").alias("amount"), "date")
    series = trend.groupBy(*by).agg(F.array_sort(F.collect_list(day)).alias("days"))
    choose = F.udf(lambda days: [row[2] for row in largest_triangles(days, points)], "array<date>", useArrow=False)
    chosen = series.select(*by, F.explode(choose("days")).alias("date"))
    same = [trend[name].eqNullSafe(chosen[name]) for name in (*by, "date")]
    return trend.join(chosen, same, "left_semi")


def sparkline_last_point(coords: DataFrame, by: tuple[str, ...] = ("customer_state",)
                         ) -> DataFrame:
    """x and y at each group's latest date."""
    last = F.max_by(F.struct("x", "y"), "date").alias("p")
    return coords.groupBy(*by).agg(last).select(*by, "p.x", "p.y")


def sparkline_points(coords: DataFrame, by: tuple[str, ...] = ("customer_state",),
                     height: int = HEIGHT) -> DataFrame:
    """'x,(height - y)' pairs joined by spaces in date order (one entry per day)."""
    pair = F.struct(F.col("date"), F.concat_ws(",", F.col("x").cast("string"),
                                               (F.lit(height) - F.col("y")).cast("string"))
                    .alias("point"))
    ordered = F.array_sort(F.collect_list(pair))
    return coords.groupBy(*by).agg(
        F.array_join(F.transform(ordered, lambda p: p["point"]), " ").alias("points"))


# Our own sparkline image: a soft area under the line, the line, and a ring on
# the latest point.  Colours are URL-escaped ('#' written as '%23').
SVG_TEMPLATE = (
    "data:image/svg+xml;utf8,"
    "<svg xmlns='http://www.w3.org/2000/svg' viewBox='-7 -7 164 64'>"
    "<polyline fill='%23C9D6E3' fill-opacity='0.45' stroke='none' points='0,50 %s 150,50'/>"
    "<polyline fill='none' stroke='%231F3A5F' stroke-width='1.2' stroke-linecap='round' "
    "stroke-linejoin='round' points='%s'/>"
    "<circle cx='%d' cy='%d' r='3' stroke='%231F3A5F' stroke-width='2' fill='white'/>"
    "</svg>")


def sparkline_svg(points: DataFrame, last: DataFrame, by: tuple[str, ...] = ("customer_state",),
                  height: int = HEIGHT) -> DataFrame:
    """One SVG data address per group from its polyline points and last point."""
    joined = points.join(last, [points[c].eqNullSafe(last[c]) for c in by]).select(
        *[points[c] for c in by], "points", F.col("x").alias("last_x"),
        F.col("y").alias("last_y"))
    svg = F.format_string(SVG_TEMPLATE.replace("%23", "%%23"), F.col("points"), F.col("points"),
                          F.col("last_x"), F.lit(height) - F.col("last_y"))
    return joined.withColumn("svg", svg)


# -- DuckDB text ------------------------------------------------------------

_TREND = """trend AS (
  SELECT customer_state, date, value, min(value) OVER w AS lo, max(value) OVER w AS hi
  FROM (SELECT customer_state, date, CAST(sum(total_item_value) AS DECIMAL(20,2)) AS value
        FROM vw_executive_overview GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY customer_state))"""
_COORDS = """coords AS (
  SELECT customer_state, date,
    CAST(CASE WHEN max(date) OVER w = min(date) OVER w THEN 0
         ELSE (150 * (date - min(date) OVER w)) // (max(date) OVER w - min(date) OVER w) END
         AS INTEGER) AS x,
    CAST(CASE WHEN hi = lo THEN 0
         ELSE (50 * CAST((value - lo) * 100 AS BIGINT)) // CAST((hi - lo) * 100 AS BIGINT) END
         AS INTEGER) AS y
  FROM trend WINDOW w AS (PARTITION BY customer_state))"""
_POINTS = """points AS (
  SELECT customer_state,
    string_agg(CAST(x AS VARCHAR) || ',' || CAST(50 - y AS VARCHAR), ' ' ORDER BY date) AS points
  FROM coords GROUP BY 1)"""
_LAST = """last_point AS (
  SELECT customer_state, arg_max(x, date) AS x, arg_max(y, date) AS y FROM coords GROUP BY 1)"""

KPI_DAILY_TREND_SQL = f"WITH {VIEW_CTES},\n{_TREND}\nSELECT * FROM trend"
SPARKLINE_COORDINATES_SQL = f"WITH {VIEW_CTES},\n{_TREND},\n{_COORDS}\nSELECT * FROM coords"
SPARKLINE_LAST_POINT_SQL = (f"WITH {VIEW_CTES},\n{_TREND},\n{_COORDS},\n{_LAST}\n"
                            "SELECT * FROM last_point")
SPARKLINE_POINTS_SQL = (f"WITH {VIEW_CTES},\n{_TREND},\n{_COORDS},\n{_POINTS}\n"
                        "SELECT * FROM points")
SPARKLINE_SVG_BY_STATE_SQL = (
    f"WITH {VIEW_CTES},\n{_TREND},\n{_COORDS},\n{_POINTS},\n{_LAST}\n"
    "SELECT p.customer_state, p.points, l.x AS last_x, l.y AS last_y, "
    f"printf('{SVG_TEMPLATE.replace('%23', '%%23').replace(chr(39), chr(39) * 2)}', "
    "p.points, p.points, l.x, 50 - l.y) AS svg "
    "FROM points p JOIN last_point l ON p.customer_state IS NOT DISTINCT FROM l.customer_state")
