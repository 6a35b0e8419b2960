from portolan.llm.licenses import inherited_licenses, url_path
from pyspark.sql import functions as F


def test_nearest_folder_gives_the_licence(spark):
    files = [("h/LICENSE", "Released under the MIT License."), ("h/a/", "x\nLicensed under CC BY-NC 4.0."), ("h/a/b/c.html", "text"),
             ("h/d.html", None), ("h/a/own", "This is licensed under the GNU General Public License, version 3."), ("other/x", "plain"),
             ("h/no", "My driving licence was renewed last week by the office"), (None, "Released under the MIT License."), ("alone", "")]
    got = {r.path: (r.licence, r.licence_from) for r in inherited_licenses(
        spark.createDataFrame([(*f, 1) for f in files], "path string, text string, score int")).collect()}
    assert got == {"h/LICENSE": ("MIT", "h/LICENSE"), "h/a/": ("CC-BY-NC-4.0", "h/a/"), "h/a/b/c.html": ("CC-BY-NC-4.0", "h/a/"),
                   "h/d.html": ("MIT", "h/"), "h/a/own": ("GPL-3.0", "h/a/own"), "other/x": (None, None), "h/no": ("MIT", "h/"),
                   None: (None, None), "alone": (None, None)}


def test_paths_of_addresses(spark):
    row = spark.range(1).select(url_path(F.lit("https://a.example/en/1.html?x=/y#z")).alias("p")).first()
    assert row.p == "a.example/en/1.html"
