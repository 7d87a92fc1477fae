"""Small hand-made inputs with odd rows. All content is made up for the tests."""

from __future__ import annotations

# Review feed lines: valid, defaulted, broken, non-object, blank and bad values.
REVIEW_LINES = [
    '{"user_id":"U1","parent_asin":"P1","asin":"A1","rating":5.0,"title":"Good","text":"Works","timestamp":1600000000001,"verified_purchase":true,"helpful_vote":2}',
    '{"user_id":"U2","parent_asin":"P1","rating":1.0,"timestamp":1600000000000,"helpful_vote":null}',
    '{"user_id":"U1","parent_asin":"P1","rating":3.0,"helpful_vote":4}',
    '{"user_id":"U1","parent_asin":"P2","rating":4.0,"timestamp":1600041600000}',
    '{"user_id":"U3","parent_asin":"P9","rating":2.0,"timestamp":-5,"helpful_vote":1}',
    '{"user_id":"U2","parent_asin":"P2","rating":null}',
    '{"user_id":"U2","parent_asin":"P2","rating":5.5}',
    '{"parent_asin":"P1","rating":4.0}',
    '{"user_id":"U3","rating":4.0}',
    "{broken",
    "   ",
    "[1, 2]",
    '{"user_id":"U4","parent_asin":"P3","rating":"4.0","Rating":1,"verified_purchase":"true","helpful_vote":2.0,"timestamp":"17"}',
    '{"user_id":"U5","parent_asin":"P3","rating":"n/a"}',
]

# Catalogue feed lines: defaults for absent keys, explicit nulls, bad numbers and lists.
CATALOG_LINES = [
    '{"parent_asin":"P1","title":"Red Soap","main_category":"Bath","store":"S1","average_rating":4.5,"rating_number":10,"price":19.99,"features":["mild","soap"],"description":["soft"],"details":{"Form":"bar","form":"bar"}}',
    '{"parent_asin":"P2","title":"Soap","price":10000,"features":[],"description":["mild"]}',
    '{"parent_asin":"P3","store":null,"price":"12.5"}',
    '{"parent_asin":"P4","title":null,"price":-1,"features":["soft","brush"]}',
    '{"title":"No key"}',
    '{"parent_asin":"P6","price":"n/a"}',
    "[1,2]",
    "{broken",
    "",
    '{"parent_asin":"P7","rating_number":3.7}',
    '{"parent_asin":"P8","rating_number":"3.7"}',
    '{"parent_asin":"P9","rating_number":"17","features":"not a list"}',
    '{"parent_asin":"P10","price":1,"price":2}',
]
