SELECT * FROM cut_topology
