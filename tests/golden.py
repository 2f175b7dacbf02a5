"""A hand-made 26-record log that reaches every rejection reason of every rule set.

The rows are made up for the tests.  ``VERDICTS`` gives, per record, the expected
first failed check under each rule set (None when accepted), in the order
code, code_dated, visitor, hourly, daily, clean.
"""

LINES = [
    "012345,2024-03-01,09:15:00,01lm,1000,True,400",
    "012345,2024-03-01,09:45:10,2301,500,False,0",
    "12345,2024-03-01,10:00:00,10pq,300,TRUE,300",
    "543210,2024-03-02,23:59:59,0101,200,False,50",
    "543210,2024-03-02,00:00:01,0l1m,100,True,150",
    "678901,2024-03-02,00:30:00,nopq,-20,False,0",
    "",
    "678901,2024-03-02,01:00:00,2345,10,False,",
    "678901,2024-03-02,01:00:00,2345,10,False,0,,",
    "678901,2024-03-02,01:00:00,2345,10,False,0, ",
    '678901,2024-03-02,01:00:00,2345,"1,0",False,0',
    "111111,,02:00:00,01no,70,True,7",
    ",2024-03-01,09:00:00,6789,5,False,0",
    "222222,2024-03-01,11:00:00,01XY,40,False,0",
    "222222,2024-03-01,11:00:00,012,40,False,0",
    "333333,2024-03-01,9:00:00,4567,8,False,0",
    "333333,2024-03-01,24:00:00,4567,x,False,0",
    "333333,2024-03-01,+5:zz,4567,+8,yes,1",
    "444444,2024-03-02,12:00:00,89lm,1.5,True,1",
    "444444,2024-03-02,12:00:00,89lm,60,False,n/a",
    "444444,2024-03-02,12:00:00,89lm,3000000000,True,1",
    "555555,2024-03-02,13:00:00,mnop,-5,True,-9",
    "\t555555 , 2024-03-02\t,13:00:00, q01p ,\t30, true ,3 ",
    "user,date,time,code,used,flag,returned",
    "666666,2024-03-02,:,lmno,1,False,0",
    "012345,2024-03-01,09:15:00,01lm,1000,True,400",
]

PROFILE_ORDER = ("code", "code_dated", "visitor", "hourly", "daily", "clean")

E, FC, MS, LEN, CH = "EMPTY_LINES", "INVALID_FIELD_COUNT", "MISSING", "INVALID_CODE_LENGTH", "INVALID_CHAR_CODE"
TM, NUM, NEG, RAT = "INVALID_TIME_FORMAT", "NUMBER_FORMAT_ERROR", "INVALID_RESOURCE_VALUE", "INVALID_RESOURCE_RATIO"
ok = None

# Per record: code, code_dated, visitor, hourly, daily, clean.
VERDICTS = [
    (ok, ok, ok, ok, ok, ok),
    (ok, ok, ok, ok, ok, ok),
    (ok, ok, ok, ok, ok, ok),
    (ok, ok, ok, ok, ok, ok),
    (ok, ok, ok, ok, ok, RAT),
    (ok, ok, ok, NEG, ok, RAT),
    (E, E, E, E, FC, FC),
    (FC, FC, FC, FC, FC, FC),
    (ok, ok, ok, ok, ok, ok),
    (ok, ok, ok, ok, FC, FC),
    (FC, FC, FC, FC, FC, FC),
    (ok, MS, MS, MS, ok, ok),
    (ok, ok, MS, ok, ok, ok),
    (CH, CH, ok, ok, ok, ok),
    (LEN, LEN, ok, ok, ok, ok),
    (ok, ok, ok, TM, ok, ok),
    (ok, ok, ok, TM, NUM, NUM),
    (ok, ok, ok, ok, ok, ok),
    (ok, ok, ok, NUM, NUM, NUM),
    (ok, ok, ok, NUM, ok, NUM),
    (ok, ok, ok, ok, ok, NUM),
    (ok, ok, ok, NEG, ok, ok),
    (ok, ok, ok, ok, ok, ok),
    (CH, CH, ok, TM, NUM, NUM),
    (ok, ok, ok, TM, ok, ok),
    (ok, ok, ok, ok, ok, ok),
]

MISSING_NAMES = {"code_dated": "MISSING_DATE", "visitor": "MISSING_DATA", "hourly": "MISSING_DATE_TIME"}
NUMBER_NAMES = {"daily": "INVALID_NUMBER"}


def expected_verdict(row: int, profile: str):
    v = VERDICTS[row][PROFILE_ORDER.index(profile)]
    if v == MS:
        return MISSING_NAMES[profile]
    if v == NUM and profile in NUMBER_NAMES:
        return NUMBER_NAMES[profile]
    return v


def golden_log(spark):
    """The golden lines as a landed log table, one stored file."""
    rows = [("1709251200_golden.log", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "stored_name string, line_no bigint, line string")
