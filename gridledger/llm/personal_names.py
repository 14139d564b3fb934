"""Word lists for detecting personal names and generating their surrogates."""

# Common given names that are not also ordinary words, by gender, with one string per script.
GIVEN_NAMES = {
    "female": (
        "Alice Amélie Ana Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire Claudia"
        " Elena Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia"
        " Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Monika"
        " Nathalie Olivia Patricia Petra Priya Sabine Sandra Sarah Sofía Sophie Susan Ursula",
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία",
    ),
    "male": (
        "Ahmed Alejandro Andreas Andrew Anthony Antoine Antonio Carlos Charles Christopher Daniel"
        " David Diego Francisco François George Hans Jacques James Javier John Jorge José Joseph"
        " Juan Jürgen Kevin Klaus Luis Lukas Manuel Matthew Michael Michel Miguel Nicolas Pablo"
        " Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William"
        " Wolfgang",
        "Александр Алексей Андрей Дмитрий Евгений Иван Игорь Максим Михаил Николай Павел Сергей",
        "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
    ),
}

# Honorifics in English, German, French and Spanish, by implied gender.
TITLES = {
    "female": "Miss Mrs Ms Frau Madame Mlle Mme Señora Sra Srta",
    "male": "Mr Herr Monsieur Señor Sr",
    "unknown": "Dr Prof",
}

# Consonants and vowels per script, used to generate pronounceable surrogate names.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghjklmnpqrstvwxz", "aeiouy"),
    "CYRILLIC": ("бвгджзклмнпрстфхцчш", "аеиоуыэюя"),
    "GREEK": ("βγδζθκλμνξπρστφχψ", "αεηιουω"),
}

# Name suffixes that indicate gender, longest first. Surrogates preserve them.
GENDERED_ENDINGS = (
    "ская ский ова ева ина ska ski ová ов ев ин ος ης ας ου a o а я α η".split()
)
