-- Accounts, churned accounts and signup span per lower-cased mail domain.
SELECT lower(split_part(email, '@', 2)) AS domain, count(*) AS accounts, count(churn_date) AS churned,
       min(signup_date) AS first_signup, max(signup_date) AS last_signup
FROM customers GROUP BY 1
