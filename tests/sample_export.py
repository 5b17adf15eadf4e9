"""A small synthetic CSV export with dirty data, for tests with hand-computed expected results."""

from pathlib import Path

FILES = {
    "customers": """customer_id,zone,signup_date
CL0001,Lazio,2026-01-02
CL0002, Veneto ,2026-01-03
CL0003,Valle d'Aosta,2026-01-04
CL0004,Molise,2026-01-05
CL0005,Veneto,2026-01-06
CL0001,Lazio,2026-01-02
,,
""",
    "suppliers": '''supplier_id,supplier_name,supply_category,zone
FR0001,Alfa,"Soil, feed",Lazio
FR0002,Alfa,Tools,Veneto
FR0003,Belù & Figli,Plants,Umbria
FR0004,"Casa ""Verde""",Plants,Lazio
''',
    "operators": """operator_id,zone,service_category
OP0001,Lazio,Coaching
OP0002,Veneto,Gardening
OP0003,Valle d'Aosta,Coaching
""",
    "requests": """\
request_id,customer_id,supplier_id,operator_id,requested_at,amount,duration_min,status
RQ0001,CL0001,FR0001,OP0001,2026-01-05 08:15,100.5,60,completata
RQ0002,CL0001,FR0001,OP0001,2026-01-05 17:40,0,,ANNULLATA
RQ0003,CL0002,FR0002,OP0002,2026-01-10 08:05,"49,50",200,In Ritardo
RQ0003,CL0002,FR0002,OP0002,2026-01-10 08:05,49.5,200,in ritardo
RQ0004, CL0002 ,FR0003,OP0002,2026-02-01 21:59,150.0,,completata
RQ0005,CL0003,FR0003,OP0003,2026-02-03 09:00,80.0,30,annullata
RQ0006,CL0004,FR0004,OP0001,2026-03-29 02:30,20.25,45,completata
RQ0007,CL0005,FR0002,OP0002,2026-03-30 10:00,n.d.,50,sospesa
RQ0008,CL0005,FR0002,OP0002,2026-03-31 10:00,10.0,50,
RQ0001,CL0001,FR0001,OP0001,2026-01-05 08:15,100.5,60,completata
,,,,,,,
""",
}


def write_sample_export(folder: Path, **overrides: str) -> str:
    """Write the four sample CSV files, replacing the content of any named in ``overrides``."""
    folder.mkdir()
    for name, content in (FILES | overrides).items():
        (folder / f"{name}.csv").write_text(content, encoding="utf-8", newline="\r\n")
    return str(folder)
