"""Distributed batch routing over road networks of any size.

Advancing every search by one road per shuffle would take as many shuffles as the longest search has steps:
hundreds for best-first search, a thousand for annealing. Instead, the network is partitioned into regions by road
count. Spark co-locates each search with its current region, a task advances it as far as that region allows,
and only searches that cross a border are shuffled again. Results never depend on the partitioning.

- `network`: regions and their margins, and the salted shuffle that co-locates work with them;
- `bands`: spatial range partitioning of the network;
- `components`: connected components;
- `cheapest`: least-cost routes, sharing one search among requests with a common endpoint;
- `hierarchy`, `far_pairs`: a contraction hierarchy, and batch queries over it for distant pairs;
- `cells`: sparse per-task search state;
- `landmarks`: optional lower bounds that prune the searches for distant pairs;
- `spelling`: string encoding of paths during a search;
- `hubs`: skew handling that splits the roads of high-degree towns into blocks;
- `relay`: the loop that moves stepwise searches between regions;
- `best_first`, `walks`: greedy and priority search, hill climbing and annealing, built on that loop;
- `router`: a facade over all of the above that takes requests and returns them with their results.
"""
