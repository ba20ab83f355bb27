"""DuckDB reference SQL for the :mod:`sigwin.plans.classification` queries that do not require a fitted model."""

TASK_LABELS = """
WITH registered AS (
    SELECT trial_id, age, sex FROM trials JOIN participants USING (subj) WHERE corpus = 'sessions'
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY trial_id)
)
SELECT 'identity_all' AS task_name, trial_id, subj AS label, 'train' AS split
FROM trials WHERE corpus IN ('faces', 'sessions', 'scenes') AND NOT contains(subj, 'test')
UNION ALL
SELECT 'identity_faces', trial_id, replace(subj, 'test-', ''), if(contains(subj, 'test'), 'test', 'train')
FROM trials WHERE corpus = 'faces'
UNION ALL
SELECT 'identity_' || corpus, trial_id, subj, 'train' FROM trials WHERE corpus IN ('sessions', 'scenes', 'pictures')
UNION ALL
SELECT 'stimulus_type', trial_id, split_part(task, '_', 1), 'train' FROM trials WHERE corpus = 'scenes'
UNION ALL
SELECT 'age_group', trial_id, if(age BETWEEN 18 AND 22, '18-22', '23-35'), 'train' FROM registered
UNION ALL
SELECT 'sex', trial_id, if(sex = 1, 'male', 'female'), 'train' FROM registered WHERE sex IN (0, 1)
"""

_TRAINING = f"SELECT * FROM ({TASK_LABELS}) WHERE split = 'train'"

TASK_CLASS_WEIGHTS = f"""
SELECT *, task_trials / (n_classes * class_trials) AS weight
FROM (
    SELECT task_name, label, count(*) AS class_trials, (sum(count(*)) OVER task)::BIGINT AS task_trials,
        count(*) OVER task AS n_classes
    FROM ({_TRAINING}) GROUP BY task_name, label WINDOW task AS (PARTITION BY task_name)
)
"""

TASK_STRATIFIED_FOLDS = f"""
SELECT task_name, trial_id, label,
    ((row_number() OVER (PARTITION BY task_name, label ORDER BY trial_id) - 1) * if(task_name = 'identity_faces', 4, 5)
        // count(*) OVER (PARTITION BY task_name, label))::INT AS fold
FROM ({_TRAINING})
"""

TASK_ONE_HOT_TARGETS = f"""
SELECT task_name, trial_id, label, split,
    coalesce([(c = label)::INT FOR c IN if(len(classes) = 2, list_reverse(classes), classes)], []) AS target
FROM ({TASK_LABELS})
LEFT JOIN (SELECT task_name, list(DISTINCT label ORDER BY label) AS classes FROM ({_TRAINING}) GROUP BY task_name)
    USING (task_name)
"""

TASK_CHANCE_BASELINE = f"""
WITH folded AS MATERIALIZED ({TASK_STRATIFIED_FOLDS}), counts AS (
    SELECT task_name, tested, label, count(*) FILTER (fold = tested) AS here, count(*) FILTER (fold <> tested) AS there
    FROM folded JOIN (SELECT DISTINCT task_name, fold AS tested FROM folded) USING (task_name)
    GROUP BY ALL
), scores AS (
    SELECT task_name, first(here ORDER BY there DESC, label) / sum(here) AS majority,
        sum(here * there) / sum(here) / sum(there) AS by_frequency
    FROM counts GROUP BY task_name, tested HAVING sum(there) > 0
)
SELECT task_name, n_trials, count(majority)::INT AS n_folds_used, avg(majority) AS majority_accuracy,
    avg(by_frequency) AS random_accuracy
FROM (SELECT task_name, count(*) AS n_trials FROM folded GROUP BY task_name) LEFT JOIN scores USING (task_name)
GROUP BY ALL
"""
