"""URL templates: the parts of a site, with what varies from page to page left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrscope.functions.measures import DOWN, UP, is_success
from edrscope.functions.url import domain_name, url_parts


def url_templates(log: DataFrame, least_rows: int = 10, least_percent: float = 1.0) -> DataFrame:
    """Hits, distinct URLs and bytes of each domain's URL templates, over 2xx records.

    URLs end before their query or fragment. A segment of the path is kept if enough of the
    domain's records have the same one at the same place, at most a hundred a place; others become
    ``*``. Records are added up by URL first, so that later steps see each URL once.
    """
    cut = F.regexp_extract("http_url", r"^[^?#]*", 0)
    urls = (
        log.where(is_success())
        .groupBy(cut.alias("url"))
        .agg(F.count(F.lit(1)).alias("hits"), F.sum(UP).alias("up"), F.sum(DOWN).alias("down"))
        .withColumn("domain_name", domain_name("url"))
        .where("domain_name <> ''")
        .withColumn("segments", F.slice(url_parts("url"), F.lit(4), F.greatest(F.size(url_parts("url")) - 3, F.lit(0))))
    )
    sizes = urls.groupBy("domain_name").agg(F.sum("hits").alias("rows"))
    counts = urls.select("domain_name", "hits", F.posexplode("segments").alias("place", "text")).groupBy("domain_name", "place", "text").agg(F.sum("hits").alias("n"))
    frequent = counts.where(F.col("n") >= least_rows).join(sizes, "domain_name").where(F.col("n") * 100 >= F.col("rows") * least_percent)
    kept = frequent.groupBy("domain_name").agg(F.collect_list(F.struct("place", "text")).alias("kept"))

    def shown(text: Column, place: Column) -> Column:
        stays = F.exists("kept", lambda k: (k["place"] == place) & (k["text"] == text))
        return F.concat(F.lit("/"), F.when((text == "") | stays, text).otherwise("*"))

    return (
        urls.join(kept, "domain_name", "left")
        .groupBy("domain_name", F.array_join(F.transform("segments", shown), "").alias("template"))
        .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("urls"), (F.sum("up") + F.sum("down")).alias("total_bytes"))
    )
