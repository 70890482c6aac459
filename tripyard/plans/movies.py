"""Movie-catalog warehouse built from raw API captures.

Captures are raw HTTP responses. Successful title responses are landed
once per movie as untouched JSON files, search pages are combined per
keyword, and the landing folder is loaded into a star schema: dim_movie,
director / country / language / certificate dimensions, dim_genre with a
movie-genre bridge, dim_release_date and fact_movie. Every table is
insert-only on its natural key, so reruns add nothing. Every movie with an
id is loaded, whatever other fields it lacks.
"""

from __future__ import annotations

import uuid

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.calendar import date_key
from tripyard.functions.money import rounded_ratio
from tripyard.operators.keys import first_per_key, load_new_keys
from tripyard.operators.storage import append_table, path_exists, staging_folder, write_and_read, write_version
from tripyard.plans.calendar_dims import days
from tripyard.plans.sql_text import rounded_ratio_sql
from tripyard.schemas import MOVIE_RAW_SCHEMA, SEARCH_PAGE_SCHEMA
from tripyard.session import fresh_folder
from tripyard.sources.landing import landed_names, read_movie_documents, write_documents
from tripyard.sources.tables import read_table

MISSING = "N/A"
RELEASE_DATE_START = "1900-01-01"
LOOKUP_DIMENSIONS = ["director", "country", "language", "certificate"]


# ------------------------------------------------------------ captures


def parsed_titles(captures: DataFrame) -> DataFrame:
    """Title captures with the parsed body and a success flag: the payload
    parses, says Response "True" and names a non-empty imdbID."""
    titles = captures.where(F.col("endpoint") == "title")
    body = F.from_json("payload", MOVIE_RAW_SCHEMA)
    return titles.withColumn("_body", body).withColumn(
        "success",
        F.coalesce((F.col("_body.Response") == "True") & (F.length("_body.imdbID") > 0), F.lit(False)),
    )


def landed_responses(captures: DataFrame) -> DataFrame:
    ok = parsed_titles(captures).where("success").select(
        F.col("_body.imdbID").alias("imdb_id"), "fetched_at", "capture_id", "payload"
    )
    first = first_per_key(ok, ["imdb_id"], ["fetched_at", "capture_id"])
    return first.select("imdb_id", "capture_id", "fetched_at", "payload")


def fetch_misses(captures: DataFrame) -> DataFrame:
    failed = parsed_titles(captures).where(~F.col("success"))
    return failed.select(
        "capture_id",
        "req_title",
        "req_year",
        "http_status",
        F.when(F.col("_body.Response") == "False", F.col("_body.Error")).alias("error"),
    )


def request_manifest(captures: DataFrame) -> DataFrame:
    ok = parsed_titles(captures).where("success").select(
        "req_title", "req_year", "fetched_at", "capture_id", F.col("_body.imdbID").alias("imdb_id")
    )
    first = first_per_key(ok, ["req_title", "req_year"], ["fetched_at", "capture_id"])
    return first.select(
        F.concat(F.col("req_title"), F.lit("|"), F.col("req_year").cast("string")).alias("request_key"), "imdb_id"
    )


def pending_requests(captures: DataFrame) -> DataFrame:
    per_pair = parsed_titles(captures).groupBy("req_title", "req_year").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("success").cast("int")).alias("_any_success")
    )
    return per_pair.where(F.col("_any_success") == 0).select("req_title", "req_year", "attempts")


def counted_search_pages(captures: DataFrame) -> DataFrame:
    """Search captures that parse with Response "True", the earliest
    capture of each (keyword, page)."""
    pages = captures.where(F.col("endpoint") == "search").withColumn("_body", F.from_json("payload", SEARCH_PAGE_SCHEMA))
    ok = pages.where(F.coalesce(F.col("_body.Response") == "True", F.lit(False))).select(
        "keyword", "page", "fetched_at", "capture_id", "_body"
    )
    return first_per_key(ok, ["keyword", "page"], ["fetched_at", "capture_id"])


def search_results(pages: DataFrame) -> DataFrame:
    rows = pages.select("keyword", "page", F.posexplode("_body.Search").alias("_pos", "_r"))
    return rows.select(
        "keyword",
        "page",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_r.imdbID").alias("imdb_id"),
        F.col("_r.Title").alias("title"),
        F.col("_r.Year").alias("year"),
        F.col("_r.Type").alias("type"),
        F.col("_r.Poster").alias("poster"),
    )


def search_totals(pages: DataFrame) -> DataFrame:
    per_keyword = pages.groupBy("keyword").agg(
        F.count_distinct("page").alias("pages"),
        F.sum(F.coalesce(F.size("_body.Search"), F.lit(0)).cast("bigint")).alias("collected"),
        F.min_by("_body.totalResults", "page").alias("_claimed_text"),
    )
    claimed = F.col("_claimed_text").try_cast("bigint")
    return per_keyword.select(
        "keyword",
        "pages",
        F.col("collected").cast("bigint").alias("collected"),
        claimed.alias("claimed"),
        F.coalesce(F.col("collected") == claimed, F.lit(False)).alias("complete"),
    )


def write_search_lists(results: DataFrame, folder: str) -> int:
    """One ``search_<URL-encoded keyword>.json`` file per keyword with its results in
    page and position order. A keyword's list is bounded by what the API
    paginates, so it fits one file."""
    per_keyword = results.groupBy("keyword").agg(
        F.sort_array(F.collect_list(F.struct("page", "position", "imdb_id", "title", "year", "type", "poster"))).alias("results")
    )
    docs = per_keyword.select(
        # No encoded keyword holds "~", so a list without a keyword has a name of its own.
        F.concat(F.lit("search_"), F.coalesce(F.url_encode("keyword"), F.lit("~"))).alias("name"),
        F.to_json(F.struct("keyword", "results")).alias("body"),
    )
    return write_documents(docs, "name", "body", folder)


# ------------------------------------------------------------ landing


def land_responses(spark: SparkSession, captures: DataFrame, landing: str, misses_path: str) -> DataFrame:
    """Write each new successful payload untouched as ``<imdbID>.json`` and
    the misses with their error to a table. Movies already landed in the
    folder are skipped."""
    first = landed_responses(captures)
    fresh = first.join(landed_names(spark, landing).select(F.col("name").alias("imdb_id")), "imdb_id", "left_anti")
    fresh = write_and_read(fresh, f"{landing}_manifest/run-{uuid.uuid4().hex[:12]}")
    write_documents(fresh, "imdb_id", "payload", landing)
    write_version(fetch_misses(captures), misses_path)
    return first


# ------------------------------------------------------------ typed fields


def _text(field: str) -> F.Column:
    return F.nullif(F.col(field), F.lit(MISSING))


def _first_listed(field: str) -> F.Column:
    v = F.trim(F.substring_index(_text(field), ",", 1))
    return F.nullif(v, F.lit(""))


def clean_fields(raw: DataFrame) -> DataFrame:
    """Typed movie columns: 'N/A' and unparsable values become NULL."""
    rt = F.filter(F.col("Ratings"), lambda r: r["Source"] == "Rotten Tomatoes")
    rt_value = F.try_element_at(rt, F.lit(1))["Value"]
    return raw.select(
        _text("imdbID").alias("imdb_id"),
        _text("Title").alias("title"),
        _text("Year").try_cast("int").alias("year"),
        _text("Rated").alias("rated"),
        F.try_to_date(_text("Released"), "dd MMM yyyy").alias("released"),
        F.regexp_extract(_text("Runtime"), r"^\s*(\d+) min", 1).try_cast("int").alias("runtime_minutes"),
        F.split(_text("Genre"), ", ").alias("genres"),
        _first_listed("Director").alias("director"),
        _first_listed("Country").alias("country"),
        _first_listed("Language").alias("language"),
        _text("Plot").alias("plot"),
        _text("Poster").alias("poster_url"),
        _text("imdbRating").try_cast("decimal(3,1)").alias("imdb_rating"),
        F.regexp_replace(_text("imdbVotes"), ",", "").try_cast("bigint").alias("imdb_votes"),
        _text("Metascore").try_cast("int").alias("metascore"),
        F.regexp_replace(_text("BoxOffice"), r"[$,]", "").try_cast("decimal(15,0)").alias("box_office_usd"),
        F.regexp_replace(F.nullif(rt_value, F.lit(MISSING)), "%$", "").try_cast("int").alias("rotten_tomatoes_pct"),
    )


def clean_from_payloads(landed: DataFrame) -> DataFrame:
    return clean_fields(landed.select(F.from_json("payload", MOVIE_RAW_SCHEMA).alias("r")).select("r.*"))


# ------------------------------------------------------------ star schema


@dataclass(frozen=True)
class MovieWarehouse:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def _insert_names(spark, path: str, names: DataFrame, name_col: str, key_col: str) -> DataFrame:
    existing = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], f"{key_col} bigint, {name_col} string")
    fresh = load_new_keys(spark, existing, names.where(F.col(name_col).isNotNull()).distinct(), [name_col], key_col)
    append_table(fresh.select(key_col, name_col), path)
    return spark.read.parquet(path)


def lookup_names(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "director": clean.select(F.col("director").alias("name")),
        "country": clean.select(F.col("country").alias("name")),
        "language": clean.select(F.col("language").alias("name")),
        "certificate": clean.select(F.col("rated").alias("name")),
    }


def release_dates(spark: SparkSession, as_of=None) -> DataFrame:
    end = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    d = F.col("full_date")
    return days(spark, RELEASE_DATE_START, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        (F.year(d) - F.year(d) % 10).cast("smallint").alias("decade"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def load_star(spark: SparkSession, clean: DataFrame, wh: MovieWarehouse, as_of=None) -> dict[str, int]:
    """Load every table, one row per movie id; rows without an id have no key
    to load under. Dimensions are written before the bridge and the fact."""
    good = first_per_key(clean.where(F.col("imdb_id").isNotNull()), ["imdb_id"], [c for c in clean.columns if c != "imdb_id"])
    with staging_folder(spark, wh.root) as staging:
        _load_star_tables(spark, write_and_read(good, staging), wh, as_of)
    return {t: spark.read.parquet(wh.path(t)).count() for t in STAR_TABLES}


def _load_star_tables(spark: SparkSession, good: DataFrame, wh: MovieWarehouse, as_of) -> None:
    if not path_exists(spark, wh.path("dim_release_date")):
        write_and_read(release_dates(spark, as_of), wh.path("dim_release_date"))
    movie_path = wh.path("dim_movie")
    existing = spark.read.parquet(movie_path) if path_exists(spark, movie_path) else spark.createDataFrame(
        [], "movie_key bigint, imdb_id string, title string, rated string, plot string, poster_url string"
    )
    fresh_movies = load_new_keys(spark, existing, good.select("imdb_id", "title", "rated", "plot", "poster_url"), ["imdb_id"], "movie_key")
    append_table(fresh_movies.select("movie_key", "imdb_id", "title", "rated", "plot", "poster_url"), movie_path)
    movies = spark.read.parquet(movie_path)

    dims = {name: _insert_names(spark, wh.path(f"dim_{name}"), names, "name", f"{name}_key") for name, names in lookup_names(good).items()}
    genres = good.select("imdb_id", F.explode("genres").alias("genre_name")).distinct()
    dim_genre = _insert_names(spark, wh.path("dim_genre"), genres.select("genre_name"), "genre_name", "genre_key")

    bridge_path = wh.path("bridge_movie_genre")
    pairs = genres.join(movies.select("imdb_id", "movie_key"), "imdb_id").join(dim_genre, "genre_name").select("movie_key", "genre_key")
    if path_exists(spark, bridge_path):
        pairs = pairs.join(spark.read.parquet(bridge_path), ["movie_key", "genre_key"], "left_anti")
    append_table(pairs, bridge_path)

    fact_path = wh.path("fact_movie")
    dates = spark.read.parquet(wh.path("dim_release_date")).select(F.col("date_key").alias("release_date_key"))
    keyed = good.join(movies.select("imdb_id", "movie_key"), "imdb_id")
    for name, column in (("director", "director"), ("country", "country"), ("language", "language"), ("certificate", "rated")):
        keyed = keyed.join(dims[name].select(F.col("name").alias(column), f"{name}_key"), column, "left")
    keyed = keyed.withColumn("_rdk", date_key("released")).join(
        F.broadcast(dates), F.col("_rdk") == F.col("release_date_key"), "left"
    )
    fact = keyed.select(
        "imdb_id", "movie_key", "director_key", "country_key", "language_key", "certificate_key",
        F.col("release_date_key").cast("int").alias("release_date_key"),
        "runtime_minutes", "imdb_rating", "imdb_votes", "metascore", "rotten_tomatoes_pct", "box_office_usd",
    )
    if path_exists(spark, fact_path):
        fact = fact.join(spark.read.parquet(fact_path).select("movie_key"), "movie_key", "left_anti")
    append_table(fact, fact_path)


STAR_TABLES = [
    "dim_movie", "dim_director", "dim_country", "dim_language", "dim_certificate", "dim_genre",
    "bridge_movie_genre", "dim_release_date", "fact_movie",
]


# ------------------------------------------------------------ reports


def best_per_genre(bridge, dim_genre, dim_movie, fact) -> DataFrame:
    """Highest rating per genre, NULL ratings last, ties to the smallest
    imdb_id. A min over an ordering struct is a partial aggregate, so a
    genre holding most movies is reduced inside each task."""
    rows = (
        bridge.join(dim_genre, "genre_key")
        .join(dim_movie.select("movie_key", "imdb_id", "title"), "movie_key")
        .join(fact.select("movie_key", "imdb_rating"), "movie_key", "left")
    )
    order = F.struct(
        F.col("imdb_rating").isNull().alias("k1"), (-F.col("imdb_rating")).alias("k2"), F.col("imdb_id").alias("k3"),
        F.col("title").alias("title"), F.col("imdb_rating").alias("imdb_rating"),
    )
    best = rows.groupBy("genre_name").agg(F.min(order).alias("b"))
    return best.select("genre_name", F.col("b.k3").alias("imdb_id"), F.col("b.title").alias("title"), F.col("b.imdb_rating").alias("imdb_rating"))


def by_decade(fact: DataFrame, release: DataFrame) -> DataFrame:
    joined = fact.join(release.select(F.col("date_key").alias("release_date_key"), "decade"), "release_date_key")
    return (
        joined.groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            rounded_ratio(F.sum("imdb_rating"), F.count("imdb_rating"), 2, "decimal(4,2)").alias("avg_imdb_rating"),
        )
        .orderBy("decade")
    )


def director_box(fact: DataFrame, directors: DataFrame) -> DataFrame:
    joined = fact.join(directors.select("director_key", F.col("name").alias("director_name")), "director_key")
    return (
        joined.groupBy("director_name")
        .agg(
            F.count(F.lit(1)).alias("movies_loaded"),
            rounded_ratio(F.sum("box_office_usd"), F.count("box_office_usd"), 2, "decimal(17,2)").alias("avg_box_office_usd"),
        )
        .where(F.col("movies_loaded") >= 2)
        .orderBy(F.col("avg_box_office_usd").desc_nulls_last(), F.col("director_name").asc())
    )


# ------------------------------------------------------------ jobs


def _captures(spark, root):
    return read_table(spark, root, "api_captures")


def land_movie_responses(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "movie_landing")
    land_responses(spark, _captures(spark, root), f"{folder}/raw", f"{folder}/fetch_misses")
    return landed_responses(_captures(spark, root))


def movie_fetch_misses(spark: SparkSession, root: str) -> DataFrame:
    return fetch_misses(_captures(spark, root))


def movie_request_manifest(spark: SparkSession, root: str) -> DataFrame:
    return request_manifest(_captures(spark, root))


def pending_movie_requests(spark: SparkSession, root: str) -> DataFrame:
    return pending_requests(_captures(spark, root))


def flatten_search_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "movie_search")
    results = write_and_read(search_results(counted_search_pages(_captures(spark, root))), f"{folder}/search_results")
    write_search_lists(results, f"{folder}/raw")
    return results


def search_total_check(spark: SparkSession, root: str) -> DataFrame:
    return search_totals(counted_search_pages(_captures(spark, root)))


def movie_clean_fields(spark: SparkSession, root: str) -> DataFrame:
    return clean_from_payloads(landed_responses(_captures(spark, root)))


def build_landing(spark: SparkSession, root: str, folder: str) -> str:
    """Land the movies and the combined search lists into one raw folder."""
    captures = _captures(spark, root)
    landing = f"{folder}/raw"
    land_responses(spark, captures, landing, f"{folder}/fetch_misses")
    results = write_and_read(search_results(counted_search_pages(captures)), f"{folder}/search_results")
    write_search_lists(results, landing)
    return landing


def load_from_landing(spark: SparkSession, landing: str, wh: MovieWarehouse, as_of=None) -> dict[str, int]:
    return load_star(spark, clean_fields(read_movie_documents(spark, landing)), wh, as_of)


def landed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the captures, then read the landing folder back the way the
    warehouse load does: one multi-line JSON record per movie file with the
    declared schema, search files skipped."""
    folder = folder or fresh_folder(spark, "movie_landing")
    landing = build_landing(spark, root, folder)
    return read_movie_documents(spark, landing).select(
        F.col("imdbID").alias("imdb_id"), F.col("Title").alias("title"), F.col("Year").alias("year"), F.col("Response").alias("response")
    )


def _loaded(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> MovieWarehouse:
    folder = folder or fresh_folder(spark, "movie_warehouse")
    wh = MovieWarehouse(f"{folder}/star")
    load_from_landing(spark, build_landing(spark, root, folder), wh, as_of)
    return wh


def movie_warehouse_load(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "movie_warehouse")
    wh = MovieWarehouse(f"{folder}/star")
    counts = load_from_landing(spark, build_landing(spark, root, folder), wh, as_of)
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def dim_movie(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return spark.read.parquet(_loaded(spark, root, None, folder).path("dim_movie"))


def movie_lookup_dims(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    wh = _loaded(spark, root, None, folder)
    fact = spark.read.parquet(wh.path("fact_movie"))
    parts = []
    for name in LOOKUP_DIMENSIONS:
        d = spark.read.parquet(wh.path(f"dim_{name}"))
        used = fact.groupBy(F.col(f"{name}_key")).agg(F.count(F.lit(1)).alias("movies"))
        parts.append(
            d.join(used, f"{name}_key", "left").select(
                F.lit(name).alias("dimension"), "name", F.col(f"{name}_key").alias("dim_key"),
                F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movie_genre_bridge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    wh = _loaded(spark, root, None, folder)
    bridge, genres, movies = (spark.read.parquet(wh.path(t)) for t in ("bridge_movie_genre", "dim_genre", "dim_movie"))
    return bridge.join(genres, "genre_key").join(movies.select("movie_key", "imdb_id"), "movie_key").select(
        "imdb_id", "genre_name", "genre_key"
    )


def fact_movie(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    return spark.read.parquet(_loaded(spark, root, as_of, folder).path("fact_movie"))


def best_movie_per_genre(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    wh = _loaded(spark, root, None, folder)
    t = {n: spark.read.parquet(wh.path(n)) for n in ("bridge_movie_genre", "dim_genre", "dim_movie", "fact_movie")}
    return best_per_genre(t["bridge_movie_genre"], t["dim_genre"], t["dim_movie"], t["fact_movie"])


def rating_by_decade(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    wh = _loaded(spark, root, None, folder)
    return by_decade(spark.read.parquet(wh.path("fact_movie")), spark.read.parquet(wh.path("dim_release_date")))


def director_box_office(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    wh = _loaded(spark, root, None, folder)
    return director_box(spark.read.parquet(wh.path("fact_movie")), spark.read.parquet(wh.path("dim_director")))


# ------------------------------------------------------------ reference SQL


def _field(path: str) -> str:
    return f"(CASE WHEN json_valid(payload) THEN payload->>'{path}' END)"


_SUCCESS = f"coalesce({_field('$.Response')} = 'True' AND length({_field('$.imdbID')}) > 0, false)"

LANDED_SQL = f"""
SELECT imdb_id, capture_id, fetched_at, payload FROM (
  SELECT {_field('$.imdbID')} AS imdb_id, capture_id, fetched_at, payload,
         row_number() OVER (PARTITION BY {_field('$.imdbID')} ORDER BY fetched_at, capture_id) AS rn
  FROM api_captures WHERE endpoint = 'title' AND {_SUCCESS}
) WHERE rn = 1
"""

FETCH_MISSES_SQL = f"""
SELECT capture_id, req_title, req_year, http_status,
       CASE WHEN {_field('$.Response')} = 'False' THEN {_field('$.Error')} END AS error
FROM api_captures WHERE endpoint = 'title' AND NOT {_SUCCESS}
"""

REQUEST_MANIFEST_SQL = f"""
SELECT req_title || '|' || CAST(req_year AS VARCHAR) AS request_key, imdb_id FROM (
  SELECT req_title, req_year, {_field('$.imdbID')} AS imdb_id,
         row_number() OVER (PARTITION BY req_title, req_year ORDER BY fetched_at, capture_id) AS rn
  FROM api_captures WHERE endpoint = 'title' AND {_SUCCESS}
) WHERE rn = 1
"""

PENDING_REQUESTS_SQL = f"""
SELECT req_title, req_year, count(*) AS attempts FROM api_captures WHERE endpoint = 'title'
GROUP BY req_title, req_year HAVING NOT bool_or({_SUCCESS})
"""

_COUNTED_PAGES = f"""
SELECT keyword, page, payload FROM (
  SELECT keyword, page, payload, row_number() OVER (PARTITION BY keyword, page ORDER BY fetched_at, capture_id) AS rn
  FROM api_captures WHERE endpoint = 'search' AND {_field('$.Response')} = 'True'
) WHERE rn = 1
"""

FLATTEN_SEARCH_PAGES_SQL = f"""
SELECT keyword, page, CAST(i + 1 AS INTEGER) AS position,
       payload->>('$.Search[' || i || '].imdbID') AS imdb_id, payload->>('$.Search[' || i || '].Title') AS title,
       payload->>('$.Search[' || i || '].Year') AS year, payload->>('$.Search[' || i || '].Type') AS type,
       payload->>('$.Search[' || i || '].Poster') AS poster
FROM (SELECT keyword, page, payload, unnest(range(CAST(json_array_length(payload, '$.Search') AS BIGINT))) AS i FROM ({_COUNTED_PAGES}))
"""

SEARCH_TOTAL_CHECK_SQL = f"""
SELECT keyword, pages, collected, claimed, coalesce(collected = claimed, false) AS complete FROM (
  SELECT keyword, count(DISTINCT page) AS pages,
         CAST(sum(coalesce(json_array_length(payload, '$.Search'), 0)) AS BIGINT) AS collected,
         TRY_CAST(arg_min(payload->>'$.totalResults', page) AS BIGINT) AS claimed
  FROM ({_COUNTED_PAGES}) GROUP BY keyword
)
"""


def _na(path: str) -> str:
    return f"nullif(payload->>'{path}', 'N/A')"


def _first_sql(path: str) -> str:
    return f"nullif(trim(split_part({_na(path)}, ',', 1)), '')"


CLEAN_FIELDS_SQL = f"""
SELECT {_na('$.imdbID')} AS imdb_id, {_na('$.Title')} AS title,
       TRY_CAST({_na('$.Year')} AS INTEGER) AS year, {_na('$.Rated')} AS rated,
       CAST(try_strptime({_na('$.Released')}, '%d %b %Y') AS DATE) AS released,
       TRY_CAST(nullif(regexp_extract({_na('$.Runtime')}, '^\\s*(\\d+) min', 1), '') AS INTEGER) AS runtime_minutes,
       string_split({_na('$.Genre')}, ', ') AS genres,
       {_first_sql('$.Director')} AS director, {_first_sql('$.Country')} AS country, {_first_sql('$.Language')} AS language,
       {_na('$.Plot')} AS plot, {_na('$.Poster')} AS poster_url,
       TRY_CAST({_na('$.imdbRating')} AS DECIMAL(3,1)) AS imdb_rating,
       TRY_CAST(replace({_na('$.imdbVotes')}, ',', '') AS BIGINT) AS imdb_votes,
       TRY_CAST({_na('$.Metascore')} AS INTEGER) AS metascore,
       TRY_CAST(regexp_replace({_na('$.BoxOffice')}, '[$,]', '', 'g') AS DECIMAL(15,0)) AS box_office_usd,
       TRY_CAST(regexp_replace(nullif((list_filter(from_json(json_extract(payload, '$.Ratings'), '[{{"Source":"VARCHAR","Value":"VARCHAR"}}]'),
                lambda r: r.Source = 'Rotten Tomatoes'))[1].Value, 'N/A'), '%$', '') AS INTEGER) AS rotten_tomatoes_pct
FROM ({LANDED_SQL})
"""

_LOADED_MOVIES = f"""
SELECT * FROM ({CLEAN_FIELDS_SQL})
WHERE imdb_id IS NOT NULL
"""

LANDED_DOCUMENTS_SQL = f"""
SELECT imdb_id, payload->>'$.Title' AS title, payload->>'$.Year' AS year, payload->>'$.Response' AS response
FROM ({LANDED_SQL})
"""

BEST_MOVIE_PER_GENRE_SQL = f"""
SELECT genre_name, imdb_id, title, imdb_rating FROM (
  SELECT genre_name, imdb_id, title, imdb_rating,
         row_number() OVER (PARTITION BY genre_name ORDER BY imdb_rating DESC NULLS LAST, imdb_id) AS rn
  FROM (SELECT DISTINCT imdb_id, title, imdb_rating, unnest(genres) AS genre_name FROM ({_LOADED_MOVIES}))
) WHERE rn = 1
"""

RATING_BY_DECADE_SQL = f"""
SELECT CAST(year(released) - year(released) % 10 AS SMALLINT) AS decade, count(*) AS movie_count,
       {rounded_ratio_sql("sum(imdb_rating)", "count(imdb_rating)", 1, 2, "DECIMAL(4,2)")} AS avg_imdb_rating
FROM ({_LOADED_MOVIES}) WHERE released BETWEEN DATE '{RELEASE_DATE_START}' AND current_date
GROUP BY 1 ORDER BY 1
"""

DIRECTOR_BOX_OFFICE_SQL = f"""
SELECT director AS director_name, count(*) AS movies_loaded,
       {rounded_ratio_sql("sum(box_office_usd)", "count(box_office_usd)", 0, 2, "DECIMAL(17,2)")} AS avg_box_office_usd
FROM ({_LOADED_MOVIES}) WHERE director IS NOT NULL
GROUP BY director HAVING count(*) >= 2 ORDER BY avg_box_office_usd DESC NULLS LAST, director_name
"""
