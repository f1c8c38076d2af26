"""A small labelled dataset of synthetic URLs, for bootstrapping a URL filter until real labels are available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Typical names of gambling, adult, pharmacy, spam, advertising, phishing and piracy sites.
_UNWANTED_NAMES = """
    casino online-casino casino-bonus poker poker-room slots jackpot-slots roulette betting sports-bets bets win-bets
    lottery-win adult adult-cams adult-dating xxx xxx-videos porn porn-tube escort-girls sexy-cams
    pills diet-pills viagra cheap-viagra cheap-meds no-prescription replica-watches payday-loans free-money free-prize
    spam spam-mailer bulk-spam link-farm click-farm ads popup-ads adserver adtrack click-track tracker
    verify-account secure-login-update warez keygen cracked-apps torrents
"""

# Typical names of ordinary sites: subjects, people, places and brands.
_ORDINARY_NAMES = """
    news daily-news city-herald the-observer weather science science-weekly nature-notes history art-history museum
    library public-library university north-college school-board research open-data statistics mathematics physics
    chemistry biology health-service hospital nursing government city-council parliament courts transport railway
    travel-guide maps national-parks recipes home-cooking bakery gardening woodworking knitting photography cinema
    theatre music-theory orchestra poetry literature bookshop dictionary encyclopedia wiki docs developer open-source
    software hardware engineering architecture energy climate ocean-studies astronomy economics finance-review
    small-business careers education languages translation philosophy community volunteers charity parenting pets
    football athletics cycling chess forum journal magazine archive foundation institute association international
    zeitung wissenschaft gesundheit bibliothek stadtwerke actualites bibliotheque recherche cuisine noticias ciencia
    anna ben carmen david elena felix hugo ines jan karin leo martin nina olga paul rosa simon tom vera yuki
    berlin dublin lyon oslo porto rome turin york acme apex atlas delta echo iris luna nova orion pine terra zen
"""

# Both classes use the same templates, so that URL structure does not leak the label.
_URL_TEMPLATES = (
    "https://{}.example.com/",
    "http://www.{}.example.net/index.html",
    "https://m.{}.example.org/en/2041",
    "https://blog.{}.example/2024/06/post?page=2",
    "https://{}.test/{}/",
    "https://pages.example.com/{}/start.html",
)


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return `url` and `is_unwanted` for every combination of site name and URL template."""

    def build_urls(names: str, is_unwanted: bool) -> DataFrame:
        urls = F.array(
            *(
                F.replace(F.lit(template), F.lit("{}"), F.col("name"))
                for template in _URL_TEMPLATES
            )
        )
        return (
            spark.range(1, numPartitions=1)
            .select(
                F.explode(F.split(F.lit(" ".join(names.split())), " ")).alias("name")
            )
            .select(
                F.explode(urls).alias("url"), F.lit(is_unwanted).alias("is_unwanted")
            )
        )

    return build_urls(_UNWANTED_NAMES, True).unionByName(
        build_urls(_ORDINARY_NAMES, False)
    )
