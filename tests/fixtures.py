"""Small listing files built by the tests, with the defects the parser must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

# An edge-case listing file: zero, negative and boundary prices, empty keys,
# a quoted comma, an empty last field, a record broken by a line break, a
# blank line, a data line that starts with 'id', trailing commas, a host name
# with parentheses and two spellings of one neighborhood and one host name.
EDGE_CASE_FILE = """id,name,host_id,host_name,neighborhood,sub_neighborhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews,last_review,reviews_per_month,host_listings_count,availability_365
1,Zero price,10,Ana,North,n1,40.1,-73.1,Private room,0,1,0,,,2,365
2,Edge 50,10,Ana,North,n1,40.1,-73.1,Private room,50,1,4,2019-05-01,0.5,2,9
3,Edge 51 and a second Ana,11,Ana,North,n2,40.1,-73.1,Entire home,51,1,0,,,1,9
4,Edge 100,12,Bo,South,s1,40.1,-73.1,Entire home,100,1,0,,,2,9
5,Edge 101,12,Bo,South,s1,40.1,-73.1,Shared room,101,1,0,,,2,9
6,Edge 200,13,Stay (NYC),South,s2,40.1,-73.1,Entire home,200,1,0,,,1,9
7,Edge 201,14,ana,East,e1,40.1,-73.1,Entire home,201,1,0,,,1,9
8,Negative price,15,Cy,East,e1,40.1,-73.1,Shared room,-5,1,0,,,1,9
9,No host,16,,East,e1,40.1,-73.1,Private room,80,1,0,,,1,9
10,No neighborhood,17,Di,,x1,40.1,-73.1,Private room,70,1,0,,,1,9
11,No room type,18,Ed,north,n1,40.1,-73.1,,300,1,0,,,1,9
12,Extra trailing commas,19,Flo,West,w1,40.1,-73.1,Shared room,30,1,0,,,1,9,,
13,"Quoted, comma",20,Gus,West,w1,40.1,-73.1,Private room,90,1,0,,,1,9
14,Empty last field,21,Hal,West,w1,40.1,-73.1,Private room,60,1,0,,,1,
15,"Split
name",22,Ivy,West,w1,40.1,-73.1,Private room,40,1,0,,,1,9

id16,Looks like a header,23,Jo,West,w1,40.1,-73.1,Private room,500,1,0,,,1,9
17,Tie one,24,Kim,West,w1,40.1,-73.1,Entire home,120,1,0,,,1,9
18,Tie two,25,Lee,West,w1,40.1,-73.1,Entire home,150,1,0,,,1,9
19,Tie three,26,Max,West,w1,40.1,-73.1,Private room,100,1,0,,,1,9"""

SOURCE = "listings/snapshot=2025-05-01/edge.csv"


def file_rows(text: str, source: str = SOURCE) -> list[tuple[str, int, str]]:
    """(source_file, line_no, line) rows of a file's text, one per physical line."""
    return [(source, i + 1, line) for i, line in enumerate(text.split("\n"))]


def lines_df(spark, text: str = EDGE_CASE_FILE, source: str = SOURCE):
    return spark.createDataFrame(file_rows(text, source), "source_file string, line_no bigint, line string")


def replace_line(text: str, prefix: str, new_line: str) -> str:
    """The file text with the line starting with ``prefix`` replaced."""
    return "\n".join(new_line if l.startswith(prefix) else l for l in text.split("\n"))
