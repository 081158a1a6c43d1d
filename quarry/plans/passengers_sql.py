"""Reference SQL (DuckDB dialect) for the passenger jobs, over tables registered as
views under their own names."""

_INT = r'[+-]?[0-9]+'
_BIG = r'[+-]?[0-9]+'
_DEC = r'[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)'
_TXT = r'(?:"(?:[^"]|"")*"|[^,"]*)'


def _num(p: str) -> str:
    return f'(?:{p}|"{p}"|""|)'


# PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
_LINE = ",".join([_num(_BIG), _num(_INT), _num(_INT), _TXT, _TXT, _num(_DEC), _num(_INT), _num(_INT), _TXT,
                  _num(_DEC), _TXT, _TXT])


def _field(i: int) -> str:
    f = f"f[{i}]"
    v = f"CASE WHEN {f} LIKE '\"%' THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"
    return f"CASE WHEN length({v}) > 0 THEN {v} END"


PASSENGERS_CTE = f"""
content AS (
  SELECT file_name, line_no, line FROM manifest_lines
  WHERE line <> 'PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked' AND length(line) > 0
),
split AS (
  SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM content WHERE regexp_full_match(line, '{_LINE}')
),
typed AS (
  SELECT file_name, line_no, f,
         TRY_CAST({_field(1)} AS BIGINT) AS PassengerId, TRY_CAST({_field(2)} AS INTEGER) AS Survived,
         TRY_CAST({_field(3)} AS INTEGER) AS Pclass, {_field(4)} AS Name, {_field(5)} AS Sex,
         TRY_CAST({_field(6)} AS DOUBLE) AS Age, TRY_CAST({_field(7)} AS INTEGER) AS SibSp,
         TRY_CAST({_field(8)} AS INTEGER) AS Parch, {_field(9)} AS Ticket, TRY_CAST({_field(10)} AS DOUBLE) AS Fare,
         {_field(11)} AS Cabin, {_field(12)} AS Embarked
  FROM split
),
fitted AS (
  SELECT * EXCLUDE (f) FROM typed
  WHERE ({_field(1)} IS NULL OR PassengerId IS NOT NULL) AND ({_field(2)} IS NULL OR Survived IS NOT NULL)
    AND ({_field(3)} IS NULL OR Pclass IS NOT NULL) AND ({_field(6)} IS NULL OR Age IS NOT NULL)
    AND ({_field(7)} IS NULL OR SibSp IS NOT NULL) AND ({_field(8)} IS NULL OR Parch IS NOT NULL)
    AND ({_field(10)} IS NULL OR Fare IS NOT NULL)
),
passengers AS (SELECT * FROM fitted),
frame AS (
  SELECT file_name, line_no, PassengerId, Survived AS label, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked
  FROM passengers
  WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age)
    AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Embarked IS NOT NULL
)"""

INGEST_PASSENGER_MANIFEST_SQL = f"WITH {PASSENGERS_CTE} SELECT * FROM passengers"

PASSENGER_FEATURE_FRAME_SQL = f"WITH {PASSENGERS_CTE} SELECT * FROM frame"

EMBARKED_FREQUENCY_SQL = f"WITH {PASSENGERS_CTE} SELECT Embarked, COUNT(*) AS passengers FROM passengers GROUP BY Embarked"

DESCRIBE_PASSENGERS_SQL = f"WITH {PASSENGERS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}::DOUBLE) AS mean, "
    f"CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}::DOUBLE) END AS stddev, "
    f"MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max FROM passengers"
    for c in ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
)

PASSENGER_TRAIN_TEST_SPLIT_SQL = f"""WITH {PASSENGERS_CTE},
b AS (SELECT file_name, line_no, PassengerId,
             CAST(('0x' || substr(md5(concat('42:', PassengerId)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
      FROM frame)
SELECT file_name, line_no, PassengerId, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM b"""

PASSENGER_CATEGORY_INDEX_SQL = f"""WITH {PASSENGERS_CTE},
freq AS (
  SELECT 'Sex' AS column_name, Sex AS category, COUNT(*) AS frequency FROM frame GROUP BY Sex
  UNION ALL
  SELECT 'Embarked', Embarked, COUNT(*) FROM frame GROUP BY Embarked
)
SELECT column_name, category, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category COLLATE "C") - 1 AS DOUBLE) AS index
FROM freq"""

CONFUSION_MATRIX_RULE_SQL = f"""WITH {PASSENGERS_CTE},
cells AS (SELECT l.label, p.prediction FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)),
scored AS (SELECT label, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS prediction FROM frame)
SELECT c.label, c.prediction, COUNT(s.label) AS count
FROM cells c LEFT JOIN scored s ON s.label = c.label AND s.prediction = c.prediction
GROUP BY c.label, c.prediction"""

ROC_AUC_EXACT_SQL = f"""WITH {PASSENGERS_CTE},
pos AS (SELECT Fare FROM frame WHERE label = 1),
neg AS (SELECT Fare FROM frame WHERE label <> 1),
wins AS (
  SELECT SUM(CASE WHEN p.Fare > n.Fare THEN 1.0 WHEN p.Fare = n.Fare THEN 0.5 ELSE 0.0 END) AS w
  FROM pos p CROSS JOIN neg n
)
SELECT CASE WHEN (SELECT COUNT(*) FROM pos) > 0 AND (SELECT COUNT(*) FROM neg) > 0
            THEN (SELECT w FROM wins) / ((SELECT COUNT(*) FROM pos) * (SELECT COUNT(*) FROM neg)) END AS auc,
       (SELECT COUNT(*) FROM pos) AS positives, (SELECT COUNT(*) FROM neg) AS negatives"""
