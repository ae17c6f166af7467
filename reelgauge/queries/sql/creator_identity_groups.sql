WITH RECURSIVE usages AS (
    SELECT DISTINCT owner_mid, nullif(owner_name, '') AS name FROM weekly_videos WHERE owner_mid IS NOT NULL
), reached AS (
    SELECT owner_mid, owner_mid AS other FROM usages
    UNION
    SELECT reached.owner_mid, theirs.owner_mid
    FROM reached JOIN usages ours ON ours.owner_mid = reached.other JOIN usages theirs ON theirs.name = ours.name
), members AS (
    SELECT owner_mid, min(other) AS group_mid FROM reached GROUP BY owner_mid
)
SELECT * FROM members JOIN (
    SELECT group_mid, count(DISTINCT owner_mid) AS account_count, count(DISTINCT nullif(owner_name, '')) AS name_count,
           sum(view_count)::BIGINT AS group_views
    FROM members JOIN weekly_videos USING (owner_mid) GROUP BY group_mid
) USING (group_mid)
