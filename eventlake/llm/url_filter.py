"""URL filter: domain rules first, then logistic regression on character n-grams of host and path.

Everything runs in SQL expressions and Spark's own machine-learning library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)

# Labelled hosts to learn from, made up after common kinds of sites: advertising, gambling, pharmacy, adult,
# fraud, piracy and link-farm hosts against news, reference, shop, school and personal ones.
BLOCKED_HOSTS = """
ads.example.org adserver.example.net ad-track.example.com www.tracker-ads.example.net clicktrack.example.org ads-click.example.com
casino-royal.example.com www.best-casino.example.net online-casino.example.org win-casino.example.com casino-bonus.example.net
free-bets.example.org www.sports-bets.example.com bet-now.example.net poker-win.example.org m.lucky-slots.example.com
cheap-pills.example.org blog.cheap-meds.example.net pills-online.example.com viagra-shop.example.net diet-pills.example.org
adult-chat.example.net www.adult-videos.example.org xxx-tube.example.com sex-dates.example.net hot-porn.example.org adult-x.example.org
spam-links.example.com link-farm.example.org www.seo-farm.example.net spam-blog.example.org content-farm.example.com spam-farm.example.net
free-money.example.net quick-loans.example.org payday-loans.example.com www.crypto-win.example.net get-rich.example.org
warez-crack.example.com keygen-free.example.net torrent-crack.example.org free-prizes.example.com replica-watch.example.net
""".split()
ALLOWED_HOSTS = """
news.example.org www.daily-news.example.com en.wiki.example.org library.example.net www.university.example.org school.example.com
blog.example.net recipes.example.com garden.example.org www.museum.example.net weather.example.com docs.example.org developer.example.net
science.example.com www.city-council.example.org health.example.net hospital.example.org bank.example.com post.example.net
m.travel.example.com hotel.example.org blog.music.example.net theatre.example.com film.example.org www.books.example.net shop.example.com
m.forum.example.org photos.example.net research.example.com law.example.org history.example.net nature.example.com maps.example.org
sport.example.net www.football.example.com jobs.example.org people.example.net the-herald.example.com m.example.org www.example.net
""".split()
# Both kinds of hosts have the same paths, so that the host decides.
PATHS = ("/", "/en/128", "/de/2019/page.html")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for one host with its subdomains, and paths that start with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path of each URL; both are empty for null or without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    return urls.withColumn("host", F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower())).withColumn(
        "path", F.regexp_extract(text, pattern, 2)
    )


def _with_grams(urls: DataFrame) -> DataFrame:
    """Add the character n-grams of host and path, with marks at both ends of the host."""
    marked = urls.withColumn("_marked", F.concat(F.lit("^"), "host", F.lit("$"), "path"))
    grams = [
        f"transform(sequence(1, greatest(length(_marked) - {n - 1}, 1)), i -> substring(_marked, i, {n}))" for n in GRAMS
    ]
    return marked.withColumn("grams", F.expr(f"concat({', '.join(grams)})")).drop("_marked")


def _hashed(urls: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(_with_grams(urls))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: url, label (1: block)."""
    labelled = [(BLOCKED_HOSTS, 1.0), (ALLOWED_HOSTS, 0.0)]
    rows = [(f"https://{host}{path}", label) for hosts, label in labelled for host in hosts for path in PATHS]
    return spark.createDataFrame(rows, "url string, label double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier to labelled URLs (url, label 0 or 1)."""
    regression = LogisticRegression(regParam=0.01, maxIter=50, featuresCol="features", labelCol="label")
    return regression.fit(_hashed(with_host_and_path(labelled)).coalesce(1))


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: LogisticRegressionModel, url: str = "url") -> DataFrame:
    """Add host, path, rule, block_score and verdict ('allow' or 'block') to `pages`.

    The longest fitting rule decides; `rule` names it. Without one, the classifier does, at a score of
    0.5. Columns of `pages` with one of these names are replaced. A URL without host is scored as an
    empty one.
    """
    added = {"host", "path", "rule", "verdict", "block_score", "features", "grams", "probability", "prediction", "rawPrediction"}
    parts = with_host_and_path(pages.select(*[c for c in pages.columns if c not in added]), url)
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for known in sorted(rules, key=lambda r: len(r.name)):
        fits = known.fits(F.col("host"), F.col("path"))
        rule, ruling = F.when(fits, known.name).otherwise(rule), F.when(fits, known.verdict).otherwise(ruling)
    scored = model.transform(_hashed(parts)).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(*parts.columns, rule.alias("rule"), "block_score", F.coalesce(ruling, learned).alias("verdict"))
