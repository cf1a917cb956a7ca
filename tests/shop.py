"""Synthetic customers, products and orders for a shop small enough to compute expected results by hand."""

import shutil
from pathlib import Path

from tillhouse.sources.warehouse import Warehouse

CUSTOMERS = """\
customer_id,customer_name,gender
1,Ada, FEMALE
2,Bo,male
3,Cy,M
4,Di,
"""

PRODUCTS = """\
product_id,product_name,product_price,supplier_id,supplier_name,store_id,store_name
10, Kettle ,$20.00,100,Acme Ltd,1,North
11,"Mug, large",5.50$,100,Acme,1,North
12,Lamp,12.345,200,Brite,2,South
13,Sample,$1.00,\\N,\\N,\\N,\\N
"""

# The last field describes the test case each order covers. The loader ignores it.
TRANSACTIONS = """\
order_id,order_date,product_id,quantity,customer_id,note
1,2019-01-05 10:00:00,10,2,1,saturday
2,2019-01-05 18:30:00,10,2,1,same product and day
3,2019-4-1 9:00:00,11,4,1,unpadded timestamp
4,2019-12-31 23:59:59,10,5,2,quarter gap
5,2019-06-30 12:00:00,12,0,2,zero base
6,2019-07-01 00:00:00,12,2,2,exactly twice the mean
7,2020-02-29 08:00:00,11,2,3,second year
8,2019-09-02 08:00:00,13,3,4,no store or supplier
9,2019-09-03 08:00:00,\\N,1,4,null product
10,2019-03-03 08:00:00,10,1,99,unknown customer
"""


def write_files(base_dir: Path) -> list[str]:
    """Write the customer, product and transaction CSVs to separate directories and return the directory paths."""
    feeds = {"customers": CUSTOMERS, "products": PRODUCTS, "transactions": TRANSACTIONS}
    for name, text in feeds.items():
        (base_dir / name).mkdir()
        (base_dir / name / f"{name}.csv").write_text(text, encoding="utf-8")
    return [str(base_dir / name) for name in feeds]


def copy_warehouse(warehouse: Warehouse, target_dir: Path) -> Warehouse:
    return Warehouse(
        warehouse.spark, shutil.copytree(warehouse.folder.path, target_dir)
    )
