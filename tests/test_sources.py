import os
import tempfile
import time

from logtally.operators import regions as rg
from logtally.sources import read_delimited, read_delimited_table, read_table
from logtally.sources import schemas
from logtally.streaming.bookings import rate_bookings, run_region_job


def test_rate_stream_counts_up(spark):
    q = rate_bookings(spark, rows_per_second=50).writeStream.format("memory").queryName("rate_probe").start()
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.table("rate_probe").count() < 20:
            time.sleep(0.5)
    finally:
        q.stop()
    values = [r["value"] for r in spark.table("rate_probe").orderBy("value").collect()]
    assert len(values) >= 20
    assert values == list(range(values[0], values[0] + len(values)))


def test_csv_with_declared_schema(spark):
    # A made-up city file with a malformed number and a semicolon delimiter.
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "cities.csv")
    with open(path, "w") as f:
        f.write("id;city;population\n1;Alba;2000\n2;Bora;12x\n3; Cora ;1001\n")
    df = read_delimited(spark, path, schemas.CITIES_POPULATION)
    rows = sorted(map(tuple, df.collect()))
    assert rows == [(1, "Alba", 2000), (2, "Bora", None), (3, " Cora ", 1001)]
    valid, quarantine = rg.validate_cities(df)
    assert [r["reason"] for r in quarantine.collect()] == ["null_population"]


def test_large_text_files_are_split_also_with_line_breaks_in_fields(spark):
    # Made-up city names with separators, quotes and, in the second file, a line break beside stray quotes.
    rows = [f'{i};"A;""b"" {i}";{i}\n' for i in range(2000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for extra, name, n in (('2000;"";1\r\n', "", 2001), ('2000;"5"" C\nd";1\n2001;6" e;"2"\n', '5" C\nd', 2002)):
            path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cities.csv")
            with open(path, "w", newline="") as f:
                f.write("".join(["id;city;population\n", extra, *rows]))
            df = read_delimited(spark, path, schemas.CITIES_POPULATION)
            assert spark.read.text(path).rdd.getNumPartitions() > 1
            found = {r["id"]: (r["city"], r["population"]) for r in df.collect()}
            assert found[7] == ('A;"b" 7', 7) and found[2000] == (name, 1) and len(found) == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_records_of_many_lines_cross_the_pieces_of_a_file(spark):
    """Made-up texts with up to 41 lines, doubled and stray quotes, separators and both line ends, in two files cut every 700 bytes."""
    texts, folder, want = ["plain", "a\nb", 'q "x" ;\n\n"y"\n', "", "l" * 30, "\n" * 40 + '"', None], tempfile.mkdtemp(prefix="csv-"), []
    for k in range(2):
        with open(os.path.join(folder, f"{k}.csv"), "w", newline="") as f:
            f.write("id;city;population\n")
            for i in range(300):
                text = texts[(i * 5 + k) % 7]
                want.append((i, 'stray " quote' if text is None else text, i))
                quoted = want[-1][1] if text is None else '"' + text.replace('"', '""') + '"'
                f.write(f"{i};{quoted};{i}" + ("\r\n" if i % 3 == 0 else "\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert sorted(map(tuple, read_delimited(spark, folder, schemas.CITIES_POPULATION).collect())) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_region_job_runs_end_to_end(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="region-job-")
    report = run_region_job(spark, d, out)
    assert report.columns == ["region", "total_population", "max_population", "n_cities"]
    assert spark.read.parquet(f"{out}/report/growth_totals").count() > 0
    assert spark.read.parquet(f"{out}/booking_counts/output").count() > 0


def test_region_job_reads_delimited_text(spark, data_root):
    # Made-up city names that need quotes: a separator, a line break, quotes, outer spaces; and a malformed number.
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "cities_population.csv"), "w", newline="") as f:
        f.write('id;city;population\n1;"A;b";200000000\n2;"C\r\nd";3\n3;"E ""f""";n/a\n4;" G ";4\n5;;5\n6;"";6\n')
    with open(os.path.join(folder, "cities_regions.csv"), "w", newline="") as f:
        f.write('city;region\n"A;b";X\n"C\r\nd";X\n"E ""f""";Y\n" G ";Y\n')
    rows = read_delimited_table(spark, folder, "cities_population").orderBy("id").collect()
    assert [r["city"] for r in rows] == ["A;b", "C\r\nd", 'E "f"', " G ", None, ""]
    read_table(spark, os.path.join(data_root, "sf0.001"), "bookings").write.parquet(f"{folder}/bookings.parquet")
    report = run_region_job(spark, folder, tempfile.mkdtemp(prefix="region-job-"), delimited=True)
    assert sorted(map(tuple, report.collect())) == [("X", 200000003, 200000000, 2), ("Y", 4, 4, 2)]
