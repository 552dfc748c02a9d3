"""DataFrame-to-DataFrame transformations.

Ids are bigints. The operators share three schemas:

* entries `(user_id, friend_id)`: a directed edge, meaning `user_id` lists `friend_id`. The reverse
  edge may not exist.
* pairs `(user_a, user_b)`: an unordered pair, lower id first.
* profiles `(line_no, user_id, name, street, city, state, dob_raw, birth_date)`.

Friend lists are kept as one row per friend and only collected into arrays when formatted for
output, because a single user may be a friend of half the network.
"""
