"""CSV without a declared schema, and folders of sheets with headers of their own."""

import datetime as dt
import os
from procura.sources.delimited import column_types, read_raw_csv, read_table_csv

# Values made up so that each column is decided by a single row of one file.
FILES = ['''flag,count,Unit Price,day,at,code,big,text,none
true,1,2,2024-02-29,2024-01-01 10:00:00,007,99999999999999999999,"",
FALSE,-5,2.50,,2024-01-01 10:00:00.5,1,1,"a
b",
''', '''flag,count,Unit Price,day,at,code,big,text,none
,9223372036854775807,-0.1,2025-01-01,,12,,,
''']


def test_types_fit_all_values_of_all_files(spark, scratch_dir):
    for k, text in enumerate(FILES):
        with open(os.path.join(scratch_dir, f"{k}.csv"), "w") as file:
            file.write(text)
    types = {r.column_name: (r.position, r.data_type, r.filled) for r in column_types(read_raw_csv(spark, scratch_dir)).collect()}
    assert types == {"flag": (1, "boolean", 2), "count": (2, "bigint", 3), "unit_price": (3, "double", 3), "day": (4, "date", 2),
                     "at": (5, "timestamp", 2), "code": (6, "string", 3), "big": (7, "string", 2), "text": (8, "string", 2),
                     "none": (9, "string", 0)}
    rows = read_table_csv(spark, scratch_dir).orderBy("count").collect()
    assert [r["count"] for r in rows] == [-5, 1, 9223372036854775807]
    assert rows[1].day == dt.date(2024, 2, 29) and rows[0].unit_price == 2.5 and rows[1].code == "007" and rows[1].text == ""
