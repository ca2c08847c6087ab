import pytest
from pyspark.sql import functions as F

from eventlens.sources import feeds, kafka, text
from eventlens.sources.feeds import FEEDS
from eventlens.sources.logs import BEHAVIOR, BEHAVIOR_TOPIC, LOG_LINES
from tests.support import MIDNIGHT, frame, make_log_df, collect_sorted_rows


def test_invalid_lines_report_first_validation_failure(spark):
    # Synthetic test data with deliberately malformed lines.
    cases = [
        ("orders", "1,create,,5", None),
        ("orders", "1,create,,5,more", None),
        ("orders", "x,create", "too few fields"),
        ("orders", None, "too few fields"),
        ("orders", "x,create,,5", "bad number"),
        ("behavior", f"1,2,{2**31},pv,5", "bad number"),
        ("access", "a - - 31/05/2025:00:00:00 +0800 GET ", None),
        ("access", "a  - - 31/05/2025:00:00:00 +0800 GET /", "bad time"),
        ("Orders", None, "unknown feed"),
    ]
    lines_df = make_log_df(spark, LOG_LINES, [case[:2] for case in cases])
    expected = [(seq, *case) for seq, case in enumerate(cases, 1) if case[2]]
    assert collect_sorted_rows(feeds.find_invalid_lines(lines_df)) == expected
    access_df = feeds.parse_valid_lines(lines_df, FEEDS["access"])
    assert collect_sorted_rows(access_df) == [(7, "a", "-", MIDNIGHT, "GET", None)]


def test_format_and_parse_round_trip(spark):
    events_df = make_log_df(
        spark, BEHAVIOR, [(-1, 2**62, 3, ' "pv" ', 0), (1, 2, 3, None, -5)]
    )
    lines_df = feeds.format_lines(events_df, FEEDS["behavior"]).select("seq", "line")
    assert collect_sorted_rows(
        feeds.accepted(feeds.parse(lines_df, FEEDS["behavior"]))
    ) == collect_sorted_rows(events_df)


def test_text_lines_are_numbered_in_order_across_blocks_and_files(spark, tmp_path):
    lines = [str(number) * (number % 3) for number in range(60)]
    (tmp_path / "a.log").write_text("".join(f"{line}\n" for line in lines[:40]))
    (tmp_path / "b.log").write_text("".join(f"{line}\n" for line in lines[40:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    lines_df = text.read_lines(session, str(tmp_path), "orders")
    seqs, actual = zip(
        *collect_sorted_rows(text.number_lines(lines_df, after_seq=5), "seq", "line")
    )
    assert lines_df.select("block").distinct().count() > 1
    assert list(actual) == lines and len(set(seqs)) == 60 and seqs[0] > 5


def test_kafka_topic_is_read_from_earliest_offset():
    # The broker hostnames are placeholders.
    topic = kafka.Topic.from_address("kafka://one:9092,two:9092/hotitems")
    servers = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    offset_options = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    assert topic.read_options(500) == {
        **servers,
        "subscribe": "hotitems",
        **offset_options,
    }
    assert topic.write_options == {**servers, "topic": "hotitems"}
    with pytest.raises(ValueError):
        kafka.Topic.from_address("kafka://one:9092")


def test_kafka_messages_encode_without_keys_and_decode_to_topic_schema(spark):
    encoded_df = kafka.encode(frame(spark, "line string", [("1,2,3,é,4",)]))
    records_df = encoded_df.withColumns(
        {
            "partition": F.lit(2),
            "offset": F.lit(9).cast("bigint"),
            "timestamp": F.timestamp_millis(F.lit(1234)),
        }
    )
    assert encoded_df.dtypes == [("value", "binary")]
    assert dict(kafka.decode(records_df).dtypes) == BEHAVIOR_TOPIC.types
    assert collect_sorted_rows(kafka.decode(records_df)) == [(9, 2, "1,2,3,é,4", 1234)]
