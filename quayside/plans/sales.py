"""Sales requests: JSON quote requests expanded into one typed row per offer, and media requests turned
into intro and outro render records for their project."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import first_word

#: A quote request: what its offers have in common, and the offered units.
QUOTE_REQUEST_SCHEMA = """
    currency string,
    valid_until date,
    payment struct<deposit_percent: double, instalments: int>,
    offers array<struct<
        unit: struct<code: string, floor: int, area_m2: double>,
        list_price: double, discount_percent: double, extras: array<string>, note: string
    >>
"""


def quote_rows(requests: DataFrame, payload_col: str = "payload", contact: str = "") -> DataFrame:
    """One typed row of 16 fields per offered unit, after the id of its request.

    The payload is a JSON object of ``QUOTE_REQUEST_SCHEMA``. Prices, deposit and instalments follow
    from the list price; a missing discount is none. ``contact`` is whom the client may answer.
    """
    request = requests.select("request_id", F.from_json(payload_col, QUOTE_REQUEST_SCHEMA).alias("request"))
    offers = request.select("request_id", "request.*").select("*", F.posexplode("offers").alias("place", "offer"))
    net = F.round(F.col("offer.list_price") * (1 - F.coalesce("offer.discount_percent", F.lit(0.0)) / 100), 2)
    deposit = F.round(net * F.col("payment.deposit_percent") / 100, 2)
    return offers.select(
        "request_id",
        (F.col("place") + 1).alias("offer_no"),
        F.col("offer.unit.code").alias("unit_code"),
        F.col("offer.unit.floor").alias("floor"),
        F.col("offer.unit.area_m2").alias("area_m2"),
        "currency",
        F.col("offer.list_price").alias("list_price"),
        F.col("offer.discount_percent").alias("discount_percent"),
        net.alias("net_price"),
        F.try_divide(net, F.nullif(F.col("offer.unit.area_m2"), F.lit(0.0))).alias("price_per_m2"),
        deposit.alias("deposit"),
        F.col("payment.instalments").alias("instalments"),
        F.try_divide(net - deposit, F.col("payment.instalments").cast("double")).alias("instalment"),
        F.array_join("offer.extras", ", ").alias("extras"),
        "valid_until",
        F.col("offer.note").alias("note"),
        F.lit(contact).alias("contact"),
    )


def media_requests(
    requests: DataFrame,
    projects: DataFrame,
    intro_media_url: str,
    intro_title: str,
    outro_title: str,
    trim_seconds: int = 5,
) -> DataFrame:
    """An intro and an outro render record per request, each with a title for the client.

    ``requests``: request_id, client_id, client_name, project_id. ``projects``: project_id,
    project_name, general_video_url. ``%s`` in a title stands for the client's first name.
    """
    joined = requests.join(projects, "project_id", "left")

    def record(kind: str, media_url: Column, title: str) -> Column:
        metadata = F.struct(F.lit(kind).alias("kind"), "client_id", "client_name", "project_name")
        return F.struct(
            F.lit(kind).alias("kind"),
            media_url.alias("media_url"),
            F.format_string(title, first_word("client_name")).alias("title"),
            F.lit(trim_seconds).alias("trim_seconds"),
            F.to_json(metadata).alias("metadata"),
        )

    records = F.array(
        record("intro", F.lit(intro_media_url), intro_title), record("outro", F.col("general_video_url"), outro_title)
    )
    return joined.select("request_id", F.explode(records).alias("record")).select("request_id", "record.*")
