WITH RECURSIVE held AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM customer_master
    UNION
    SELECT id, 'phone', phone_number FROM customer_master
),
contacts AS (SELECT * FROM held WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
reachable AS (
    SELECT id AS customer_id, id AS other FROM customer_master
    UNION
    SELECT customer_id, theirs.id
    FROM reachable
    JOIN contacts mine ON mine.id = other
    JOIN contacts theirs ON theirs.kind = mine.kind AND theirs.contact = mine.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
