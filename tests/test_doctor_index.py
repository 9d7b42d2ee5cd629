from pyspark.sql import functions as F

from carebeam.operators.store import read_layer
from carebeam.plans.doctor_index import index_doctors, master_doctor_index, rekeyed_visits, visits_by_entry
from carebeam.plans.silver import silver_from_feed
from carebeam.session import lake_dir

ENTRIES = "doctor_id long, doctor_name string, specialty string"


def test_entries_of_one_doctor_share_the_smallest_id(spark):
    rows = [
        (5, "Dr. Ana Bel", "Cardiology"),
        (3, "DR  ANA BEL", "cardiology "),
        (4, "Dr. Aná Bel", None),
        (6, "Dr. Max Ohm", "Cardiology"),
        (7, "Dr Max Ohm", "Oncology"),
        (8, "Dr. Max Ohm", None),
        (2, "dr max ohm", None),
        (9, None, "Cardiology"),
        (10, None, "Cardiology"),
        (11, "Dr. Eva Lind", None),
        # The same entry twice.
        (12, "Dr. Eva Lind", None),
    ]
    index = index_doctors(spark.createDataFrame(rows, ENTRIES))
    found = {r.doctor_id: r.master_doctor_id for r in index.collect()}
    assert found == {5: 3, 3: 3, 4: 3, 6: 6, 7: 7, 8: 2, 2: 2, 9: 9, 10: 10, 11: 11, 12: 11}

    pairs = [("Dr. Ana Bel", "Cardiology"), ("Dr. Aná Bel", None), ("Dr. Eva Lind", None), (None, "Cardiology"), ("Dr. Ana Bel", "Cardiology")]
    silver = spark.createDataFrame(pairs, "doctor_name string, specialty string")
    visits = {r.doctor_id: r.visits for r in visits_by_entry(index, silver).collect() if r.visits}
    assert visits == {5: 2, 4: 1, 11: 1, 9: 1}

    doctors = spark.createDataFrame([(1, *pairs[0]), (2, *pairs[1]), (3, *pairs[2]), (4, *pairs[3])], ENTRIES)
    facts = spark.createDataFrame([(n, n % 4 + 1) for n in range(8)], "appointment_id long, doctor_id long")
    masters = {r.appointment_id: r.doctor_id for r in rekeyed_visits(facts, doctors, index).collect()}
    assert masters == {n: {1: 3, 2: 3, 3: 11, 4: 9}[n % 4 + 1] for n in range(8)}


def test_visits_add_up_to_all_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    index = master_doctor_index(spark, folder)
    total = silver_from_feed(spark, folder).count()
    assert index.agg(F.sum("visits")).first()[0] == total
    stored = read_layer(spark, f"{lake_dir(spark)}/masters/doctor_appointments")
    by_master = {r[0]: r[1] for r in index.groupBy("master_doctor_id").agg(F.sum("visits")).where("sum(visits) > 0").collect()}
    assert {r[0]: r[1] for r in stored.groupBy("doctor_id").count().collect()} == by_master
