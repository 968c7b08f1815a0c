import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def rows_of(df_rows, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df_rows)


def assert_same_rows(spark_df, duck_rel, columns, rel_tol=1e-9):
    got = sorted(tuple(r[c] for c in columns) for r in spark_df.collect())
    want = sorted(tuple(r) for r in duck_rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is b, (g, w)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
